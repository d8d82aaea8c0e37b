"""DuckDB SQL equivalents of the queries in `heatledger.plans.savings`."""

from heatledger.plans.shared_sql import WITH_SHARED

KPI_ENERGY_SAVINGS = f"{WITH_SHARED} SELECT * FROM monthly_rows WHERE kpi_id = 'KPI_19'"

KPI_CO2_REDUCTION = f"{WITH_SHARED} SELECT * FROM monthly_rows WHERE kpi_id = 'KPI_20'"

ANNUAL_ENERGY_REDUCTION = f"""{WITH_SHARED}
SELECT edificio_id, energy_months AS months_counted, use_kwh, baseline_kwh, saving_pct, saving_eur
FROM annual"""

ANNUAL_CO2_REDUCTION = f"""{WITH_SHARED}
SELECT edificio_id, co2_months AS months_counted, actual_kg, baseline_kg, reduction_pct,
       avoided_tonnes
FROM annual"""

MONTHLY_SAVINGS_LEDGER = f"""{WITH_SHARED}
SELECT edificio_id, month_start, use_kwh, baseline_kwh, saving_pct, saving_eur,
       actual_kg, baseline_kg, reduction_pct, avoided_tonnes
FROM ledger"""

PORTFOLIO_SAVINGS_ROLLUP = f"""{WITH_SHARED}
SELECT coalesce(month_label, year_label, 'all') AS period,
       count(DISTINCT edificio_id) AS n_buildings,
       sum(l.use_kwh) AS use_kwh, sum(l.baseline_kwh) AS baseline_kwh,
       (sum(l.baseline_kwh) - sum(l.use_kwh)) / nullif(sum(l.baseline_kwh), 0) * 100 AS saving_pct,
       sum(l.saving_eur) AS saving_eur
FROM (
    SELECT *, strftime(month_start, '%Y') AS year_label,
           strftime(month_start, '%Y-%m') AS month_label
    FROM ledger WHERE use_kwh + baseline_kwh IS NOT NULL
) l
GROUP BY ROLLUP (year_label, month_label) HAVING count(*) > 0"""

ROLLING_ANNUAL_SAVINGS = f"""{WITH_SHARED}
SELECT m.edificio_id, m.month_start, m.use_kwh, y.use_kwh AS year_ago_kwh,
       count(w.use_kwh)::INT AS months_counted,
       (sum(w.baseline_kwh) - sum(w.use_kwh)) / nullif(sum(w.baseline_kwh), 0) * 100
           AS saving_pct_12m
FROM ledger m
LEFT JOIN ledger y
  ON y.edificio_id = m.edificio_id AND y.month_start = m.month_start - INTERVAL 12 MONTH
LEFT JOIN (SELECT * FROM ledger WHERE use_kwh + baseline_kwh IS NOT NULL) w
  ON w.edificio_id = m.edificio_id
 AND w.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
GROUP BY ALL"""

CORRECTED_SAVINGS_LEDGER = f"""{WITH_SHARED},
unspiked AS (
    SELECT *, lag(kwh) OVER (PARTITION BY edificio_id, counter ORDER BY time_index) AS previous_kwh
    FROM (
        SELECT edificio_id, counter, time_index, kwh,
               list(kwh) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
               list(kwh) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later
        FROM counter_steps WINDOW w AS (PARTITION BY edificio_id, counter ORDER BY time_index)
    ) WHERE list_contains(
        flatten([[a > 0 AND b >= a AND kwh - b > 3 * (b - a) FOR b IN later] FOR a IN earlier]),
        true
    ) IS NOT TRUE
),
dips AS (
    SELECT f.edificio_id, f.counter, f.time_index AS since, min(p.time_index) AS till
    FROM unspiked f JOIN unspiked p USING (edificio_id, counter)
    WHERE f.kwh < f.previous_kwh AND p.time_index > f.time_index
      AND p.kwh > (f.kwh + f.previous_kwh) / 2
    GROUP BY ALL HAVING arg_min(p.kwh - f.previous_kwh, p.time_index) >= 0
    UNION ALL
    SELECT edificio_id, counter, '-infinity'::TIMESTAMP, min(time_index)
    FROM unspiked WHERE kwh > 0 GROUP BY ALL
    HAVING arg_min(kwh, time_index) * (count(*) - 1) > 100 * (max(kwh) - arg_min(kwh, time_index))
),
rises AS (
    SELECT edificio_id, counter, coalesce(lag(time_index) OVER w, time_index) AS since,
           time_index AS till, if(kwh > lag(kwh) OVER w, kwh - lag(kwh) OVER w, 0) AS rise
    FROM unspiked p WHERE NOT EXISTS (
        FROM dips d WHERE d.edificio_id = p.edificio_id AND d.counter = p.counter
                      AND p.time_index >= d.since AND p.time_index < d.till)
    WINDOW w AS (PARTITION BY edificio_id, counter ORDER BY time_index)
),
parts AS (
    SELECT *, if(rise = 0, 0, rise * epoch(least(till, month + INTERVAL 1 MONTH)
                                           - greatest(since, month)) / epoch(till - since)) AS kwh
    FROM (SELECT *, unnest(generate_series(date_trunc('month', since), till, INTERVAL 1 MONTH))
                    AS month FROM rises)
),
months AS (
    SELECT edificio_id, month::DATE AS month_start, sum(kwh) FILTER (counter = 'gas') AS gas,
           sum(kwh) FILTER (counter = 'biomass') AS biomass
    FROM parts GROUP BY 1, 2
)
SELECT edificio_id, month_start, biomass + gas AS use_kwh,
       area_m2 * baseline_kwh_m2 * e.weight AS baseline_kwh,
       (baseline_kwh - use_kwh) / nullif(baseline_kwh, 0) * 100 AS saving_pct,
       (baseline_kwh - use_kwh) * price_eur_kwh AS saving_eur,
       gas * gas_scale * gas_kg_per_kwh AS actual_kg,
       area_m2 * baseline_kwh_m2 * c.weight * baseline_kg_per_kwh AS baseline_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS reduction_pct,
       (baseline_kg - actual_kg) / 1000 AS avoided_tonnes
FROM months JOIN params USING (edificio_id)
LEFT JOIN weights e ON e.profile = 'energy' AND e.month = month(month_start)
LEFT JOIN weights c ON c.profile = 'co2' AND c.month = month(month_start)"""
