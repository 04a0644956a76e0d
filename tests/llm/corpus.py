"""Small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk ja ør ny kv ull ett hj".split(),
    "south": "ma lo ña ri ce ta bo qui".split(),
    "east": "жа ко ли ну ше вы да по".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "  leading and\x0btrailing\x0c ",
    "É é\xa0É İ ß 日本語 😀 \x00 \x1c",
    "</s> <s> <unk> <0x41> ▁ ▁▁x",
    "12345 !!! ...",
    "again " * 40,
]


def prose(seed: int, num_words: int = 80, lang: str = "south") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return stem + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def make_documents(spark, texts, langs=None):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    langs = langs or ["south"] * len(texts)
    rows = [
        (n, t, lang, "web", len(t or ""))
        for n, (t, lang) in enumerate(zip(texts, langs))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns to ``df`` whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def collect_by_key(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
