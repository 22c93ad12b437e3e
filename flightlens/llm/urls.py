"""Allowing and blocking URLs, by rule and by the words in them.

Rules decide the URLs they fit. The others are judged by what the rules teach:
host names are split into words, and a naive Bayes classifier over the words
of host and path learns which occur in blocked URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.staging import staged
from flightlens.llm.words import hash_words, slices

# Verdicts for a host with its subdomains and the start of a path.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
LONGEST_WORD = 63  # the longest label that a host may have
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path; both are empty without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, uses) of a text column named text, without markup; word is a 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                plain = pc.replace_substring_regex(part.column("text"), r"<[^>]*>", " ")
                words, uses = np.unique(hash_words(plain).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], ["word", "uses"])

    return texts.select("text").mapInArrow(run, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def _substrings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        for name in frame["name"]:
            parts = sorted({name[a:b] for a in range(len(name)) for b in range(a + 1, min(len(name), a + LONGEST_WORD) + 1)})
            yield pd.DataFrame({"name": name, "part": parts, "word": hash_words(pa.array(parts)).hashes.view(np.int64)})


def best_split(name: str, uses: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name under their frequencies (Viterbi); unknown words cost more the longer they are."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            part = name[start:end]
            chance = log(uses[part] / total) if part in uses else log(1 / total) - 3 * len(part)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) of every distinct name, letters and digits only, split by the ``counts`` of words.

    Only words that occur in a name are looked up, by a join.
    """
    total = max(counts.agg(F.sum("uses")).first()[0] or 0, 2)
    distinct = names.select("name").where(F.col("name").rlike("^[a-z0-9]+$")).distinct()
    parts = distinct.mapInPandas(_substrings, "name string, part string, word long")
    known = parts.join(counts, "word", "left").groupBy("name").agg(F.collect_list(F.when(F.col("uses").isNotNull(), F.struct("part", "uses"))).alias("known"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            words = [best_split(name, {k["part"]: k["uses"] for k in known}, total) for name, known in zip(frame["name"], frame["known"])]
            yield pd.DataFrame({"name": frame["name"], "words": words})

    return known.mapInPandas(run, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str], texts: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_odds) of every row of ``pages`` (page_id, url).

    A rule names a host and the start of a path, such as ``example.com/en/``;
    it fits subdomains too, and the longest decides. Other URLs are blocked if
    their words are likelier in URLs that the rules block than in those they
    allow; blocked_odds is the logarithm of that ratio. With an even ratio, or
    rules of one verdict only, they are allowed. A null URL has empty parts.
    ``texts`` (text) supplies the word frequencies that split host names.

    URLs are judged by kind: a host and a path whose numbers are left open. So
    a host with most of the pages costs no more than any other, and teaches no
    more. The top-level domain is not a word. Repeated rows are judged alike, and
    an empty table has no verdicts.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    parted = parted.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("kind", F.regexp_replace("path", "[0-9]+", "0"))
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    taught = lambda which: F.max((verdict == which).cast("int"))
    kinds = staged(parted.groupBy("host", "kind").agg(taught("block").alias("blocked"), taught("allow").alias("allowed")), "url-kinds")
    pieces = F.filter(F.split(F.regexp_replace("host", r"\.[^.]*$", ""), "[^a-z0-9]+"), lambda w: w != "")
    hosts = kinds.select("host").distinct().select("host", F.explode_outer(pieces).alias("name"))
    worded = hosts.join(split_names(hosts, word_counts(texts)), "name", "left").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    in_path = F.filter(F.split(F.lower("kind"), r"[^\p{L}0-9]+"), lambda w: w != "")
    words = F.concat("words", F.transform(in_path, lambda w: F.concat(F.lit("/"), w)))
    said = staged(kinds.join(worded, "host").select("host", "kind", "blocked", "allowed", F.explode(words).alias("word")), "url-words")
    uses = said.groupBy("word").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("blocked", "allowed")))
    blocked, allowed, distinct = (x or 0 for x in uses.agg(F.sum("blocked"), F.sum("allowed"), F.count("*")).first())
    weight = F.log((F.col("blocked") + 1) / (blocked + distinct)) - F.log((F.col("allowed") + 1) / (allowed + distinct)) if blocked and allowed else F.lit(0.0)
    # Written before they are joined again, so that Spark can deal a common word or a busy site to many tasks.
    weights = staged(uses.select("word", weight.alias("weight")), "word-weights")
    odds = staged(said.join(weights, "word").groupBy("host", "kind").agg(F.sum("weight").alias("odds")), "url-odds")
    judged = parted.join(odds, ["host", "kind"], "left").withColumn("odds", F.coalesce("odds", F.lit(0.0)))
    by_words = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict, by_words).alias("verdict"), F.col("odds").alias("blocked_odds"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL under RULES; the pages' own texts tell how host names split."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, RULES, pages.select(F.col("html").alias("text")))
