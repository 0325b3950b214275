"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from spendcurve.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung keit ber ge zu ä ü ß pf".split(),
    "cc": "ка то ни ра ст ов ло пре".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key size id content doc start end count node digest blob shard repeat score label bucket piece"
    " kept length others lot epoch text_sha256 n_bytes vector pivots a.b"
).split()


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, n_partitions=3):
    """Build a documents table from (doc_id, text[, lang[, source]]) and add conflicting columns."""
    padded = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded, SCHEMAS["documents"]), n_partitions
    )


def with_conflicting_columns(df, n_partitions=3):
    extra_columns = [
        f"7 AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).coalesce(n_partitions)


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and IDs."""
    return [
        (901, None, None, None),
        (902, "", "aa", "web"),
        (903, " \t\n", "aa", None),
        (904, "12345 --- 67", "bb", "web"),
        (905, generate_text("long", 30_000), "aa", "books"),
        (906, generate_text("twice", 80, "bb"), "bb", "web"),
        (906, generate_text("twice", 80, "bb"), "bb", "web"),
        (907, generate_text("one id", 60), "aa", None),
        (907, generate_text("two texts", 60, "cc") + " 😀", "cc", "books"),
        (None, generate_text("no id", 70), None, "web"),
        (None, generate_text("no id either", 70), "aa", "web"),
        (-5, "x", "aa", ""),
    ]


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
