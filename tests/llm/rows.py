"""Made-up documents for the tests, odd ones included."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Invented texts: empty, null, white space, several scripts, special strings, repeats.
TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "Plain words, it's what we're testing; they'll do.",
    "two  spaces\u00a0and a\tno-break one \n next line  ",
    "half \xbd and \xb2 squares \xaa\xba 1234567 3.14 _under_score__ 'quoted' ''s",
    "special <|endoftext|> in the middle <|startoftext|>x",
    "\u0130stanbul \u0131\u015f\u0131k \u03a3\u0391\u03a3 \u65e5\u672c\u8a9e \U0001f600 e\u0301",
    "Gr\xfc\xdfe aus K\xd6LN\u2026 \u201cquotes\u201d",
    "x" * 3000 + " " + "9" * 500,
    "Plain words, it's what we're testing; they'll do.",
    "Plain words,it's what\nwe're testing; they'll do.",
]


def documents(spark, texts=TEXTS, sources=("a",)):
    rows = [(i, t, None if i % 3 else "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
