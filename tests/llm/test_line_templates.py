import math
import random
import re
from collections import Counter, defaultdict

from heatledger.llm.line_templates import drop_template_lines
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text


def shape_of(line):
    masked = tuple(
        "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
    )
    return masked if set(masked) - {"<*>"} else tuple(line.split())


def brute_force_remove_templates(texts, min_docs):
    docs_by_shape = defaultdict(set)
    support = Counter()
    docs_by_template = defaultdict(set)
    for text in texts:
        for shape in filter(None, map(shape_of, text.split("\n"))):
            docs_by_shape[shape].add(text)
    fields = {
        s: [(len(s), s[:2], *field) for field in enumerate(s)] for s in docs_by_shape
    }
    for shape, docs in docs_by_shape.items():
        support.update(dict.fromkeys(fields[shape], len(docs)))
    templates = {}
    for shape, docs in docs_by_shape.items():
        min_support = sorted(support[field] for field in fields[shape])[
            -math.ceil(len(shape) * 3 / 5)
        ]
        templates[shape] = frozenset(
            field for field in fields[shape] if support[field] >= min_support
        )
        docs_by_template[templates[shape]] |= docs
    frequent_shapes = {
        shape
        for shape in docs_by_shape
        if len(docs_by_template[templates[shape]]) >= min_docs
    }
    return [
        "\n".join(s for s in t.split("\n") if shape_of(s) not in frequent_shapes)
        for t in texts
    ]


def test_drops_lines_that_differ_only_in_variable_fields(spark):
    # The log lines and email addresses are synthetic test data.
    texts = [
        f"Posted by {generate_text(1, n)} in the forum\n{generate_text(12, n)}\n\n"
        f"2031-05-0{n} login from user{n}@example.org\n{generate_text(5, -n)}\n  Accept   cookies"
        for n in range(1, 6)
    ]
    actual = collect_sorted_by_id(
        drop_template_lines(documents(spark, texts)), "text", "n_lines", "dropped_lines"
    )
    assert actual == [
        (f"{generate_text(12, n)}\n\n{generate_text(5, -n)}", 6, [0, 3, 5])
        for n in range(1, 6)
    ]


def test_template_frequency_counts_only_distinct_texts(spark):
    texts = [f"{generate_text(9, n)}\nSeen four times\n{n} {n}" for n in range(4)]
    texts += ["7 7\n" + "Again and again\n" * 9, None, "", *["A copied document"] * 30]
    actual = collect_sorted_by_id(
        drop_template_lines(documents(spark, texts)), "text", "n_dropped"
    )
    assert actual == [(text, 0) for text in texts]


def test_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)

    def make_random_line():
        return " ".join(rng.choices("abcdefg12", range(9, 0, -1), k=rng.randrange(8)))

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randrange(1, 9)))
        for _ in range(150)
    ]
    expected = brute_force_remove_templates(texts, 3)
    assert 0.2 < len("".join(expected)) / len("".join(texts)) < 0.9
    assert (
        collect_sorted_by_id(
            drop_template_lines(documents(spark, texts), min_docs=3), "text"
        )
        == expected
    )
