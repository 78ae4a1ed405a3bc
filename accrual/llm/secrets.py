"""Secrets in texts, with the parts of a credential linked to each other.

Assignments of passwords and tokens, cloud access ids and long hex strings are
reported wherever they stand. Weaker candidates (long mixed strings, private
keys, account names, service addresses) are reported only if a part that
completes them stands close by: a secret next to an identifier or an address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.session import materialize

# A part completes another if at most so many characters stand between them.
SCOPE = 300

# Kind, pattern, group whose length counts, least length, whether it holds the secret itself
# (None: takes no part in a credential, as hex strings are mostly checksums).
STRONG = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, False),
    ("hex", r"[0-9a-f]+", 0, 16, None),
]
WEAK = [
    ("key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----|"
            r"(?<![A-Za-z0-9+/])(?=[^\s]{0,39}[A-Z])(?=[^\s]{0,39}[a-z])(?=[^\s]{0,39}[0-9])"
            r"[A-Za-z0-9+/]{40,}={0,2}", 0, 40, True),
    ("account", r"""(?i:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?"""
                r"""([A-Za-z0-9_.@-]+)""", 1, 3, False),
    ("endpoint", r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 8, False),
]
RULES = [(kind, re.compile(pattern, re.ASCII), group, least, secret)
         for kind, pattern, group, least, secret in STRONG + WEAK]
KINDS = [rule[0] for rule in RULES]
SPAN = "struct<start:int, rank:int, end:int, secret:boolean>"
CREDENTIAL = f"struct<secret:{SPAN}, identifier:{SPAN}, endpoint:{SPAN}>"


def find_parts(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, rank of the kind, end and secrecy of every candidate, in code points."""
    return [(m.start(), rank, m.end(), secret)
            for rank, (_, pattern, group, least, secret) in enumerate(RULES)
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def in_words(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def credentials(parts: DataFrame) -> DataFrame:
    """Per text its credentials, and the weak parts that a complementary part completes.

    An interval join: identifiers and endpoints cover the stretches of SCOPE
    characters that they reach, and a secret looks only into those it touches.
    A credential is a secret with the nearest identifier and the nearest
    endpoint, of equally near ones the first; one of the two may be missing.
    """
    def stretches(reach: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("part.start") - reach) / SCOPE),
                                    F.floor((F.col("part.end") + reach) / SCOPE)))

    secrets = parts.where("part.secret").select("key", F.col("part").alias("secret"), stretches(0).alias("stretch"))
    others = parts.where("not part.secret").select("key", F.col("part").alias("other"), stretches(SCOPE).alias("stretch"))
    gap = F.greatest(F.col("secret.start"), F.col("other.start")) - F.least("secret.end", "other.end")
    near = secrets.join(others, ["key", "stretch"]).withColumn("gap", gap).where(F.col("gap").between(0, SCOPE))
    is_endpoint = F.col("other.rank") == KINDS.index("endpoint")
    nearest = lambda chosen: F.min(F.when(chosen, F.struct("gap", "other")))["other"]
    found = near.groupBy("key", "secret").agg(nearest(~is_endpoint).alias("identifier"),
                                              nearest(is_endpoint).alias("endpoint"), F.collect_set("other").alias("others"))
    weak = F.array_distinct(F.flatten(F.collect_list(F.array_append("others", F.col("secret")))))
    return found.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("secret", "identifier", "endpoint"))).alias("credentials"),
        F.filter(weak, lambda part: part["rank"] >= len(STRONG)).alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document: doc_id, ``strong`` and ``linked`` spans, ``credentials``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Spans
    are arrays of structs (start, rank in KINDS, end, secret), offsets in code
    points, end exclusive. A credential names the spans of its secret, identifier
    and endpoint. A null or empty text has none, and an empty table gives an empty
    one. Rows with the same id are judged by their own texts.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"],
                                "parts": [find_parts(t) if t else [] for t in batch["text"]]})

    key = F.xxhash64("doc_id", "text")
    found = materialize(docs.select("doc_id", key.alias("key"), "text").mapInPandas(
        scan, f"doc_id long, key long, parts array<{SPAN}>"), "credential-parts")
    parts = found.dropDuplicates(["key"]).select("key", F.explode("parts").alias("part"))
    linked = materialize(credentials(parts), "credentials")
    return found.join(linked, "key", "left").select(
        "doc_id", F.filter("parts", lambda p: p["rank"] < len(STRONG)).alias("strong"),
        F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked"),
        F.coalesce("credentials", F.array().cast(f"array<{CREDENTIAL}>")).alias("credentials"))
