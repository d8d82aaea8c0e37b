"""Readers and writers for files, databases, JSON documents and raw text."""
