"""Small document tables made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None, sources=None):
    """A documents table with the ids 0, 1, 2, ... and the given texts."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "web", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "one two", "é ß ŁÓDŹ 日本語", "\x00 \x1f x", "a" * 50_000, "word " * 30_000, "🙂 🙂🙂", "One"]
