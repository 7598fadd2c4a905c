"""Allow and block lists for URLs, matched by hash prefixes with built-in functions alone.

Each URL is expanded into expressions, every host suffix followed by every directory of its path.
They are equi-joined with the rules on a short prefix of their SHA-256 digests. A hit counts only
once the full digest confirms it, and the most specific confirmed rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import MAX_BROADCAST_BYTES, broadcast_if_small
from riskframe.sources.scratch import store

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _count_occurrences(column: str, character: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(character)))


def _path_prefix(depth: Column) -> Column:
    """``path`` up to and including its slash number ``depth``; empty for depth 0."""
    before = F.call_function("substring_index", F.col("path"), F.lit("/"), depth)
    return F.when(depth > 0, F.concat(before, F.lit("/"))).otherwise("")


def _hash_columns(expression: Column, prefix_bytes: int) -> dict[str, Column]:
    digest = F.unhex(F.sha2(expression, 256))
    return {"digest": digest, "prefix": F.substring(digest, 1, prefix_bytes)}


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Rules filed under their host and directory, each with a ``precedence`` that sorts as it ranks."""
    valid = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "action",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    depth = _count_occurrences("path", "/")
    rule = F.concat("host", "path")
    hashed = _hash_columns(F.concat("host", _path_prefix(depth)), prefix_bytes)
    return valid.distinct().select(
        hashed["prefix"].alias("prefix"),
        hashed["digest"].alias("rule_digest"),
        F.col("path").alias("rule_path"),
        (_count_occurrences("host", ".") + 1).alias("labels"),
        depth.alias("depth"),
        F.struct(
            F.length(rule).alias("length"),
            (F.col("action") == BLOCK).alias("blocks"),
            F.length("host").alias("host_length"),
            rule.alias("rule"),
            "action",
        ).alias("precedence"),
    )


def _build_lookup_expressions(max_labels: int, max_depth: int) -> Column:
    """Host suffixes followed by directories, as far as any rule reaches, however long the URL is."""
    label_counts = F.sequence(
        F.lit(1), F.least(_count_occurrences("host", ".") + 1, F.lit(max_labels))
    )
    depths = F.sequence(
        F.lit(0), F.least(_count_occurrences("path", "/"), F.lit(max_depth))
    )

    def under_suffix(labels: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -labels)
        return F.transform(depths, lambda depth: F.concat(suffix, _path_prefix(depth)))

    return F.flatten(F.transform(label_counts, under_suffix))


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Per page: its id, ``host``, ``path``, the deciding ``rule`` if any, and the ``verdict``.

    ``rules`` has the columns of ``RULE_SCHEMA``. A rule fits its host and all subdomains where the
    path starts with its own. The longest rule wins, then a block, then the longer host; without a
    rule the verdict is ``default``. Rules without a host or a known action are ignored, and a null
    rule path fits every path. Rules beyond ``broadcast_bytes`` are joined by a shuffle.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, port and user included,
    with A-Z lower-cased. A null URL, or one without ``://``, has an empty host and path. Repeated
    rows and null ids are each returned, other columns are ignored, and no rows give no rows.
    """
    index = store(_build_rule_index(rules, prefix_bytes))
    max_labels, max_depth = index.select(F.max("labels"), F.max("depth")).first()
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, part), F.lit(""))
        for part in (1, 2)
    )
    parsed = pages.select(
        F.col(id_column).alias("id"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    )
    expanded = parsed.withColumn(
        "expression",
        F.explode(_build_lookup_expressions(max_labels or 1, max_depth or 0)),
    )
    hits = expanded.withColumns(_hash_columns(F.col("expression"), prefix_bytes)).join(
        broadcast_if_small(index, broadcast_bytes), "prefix"
    )
    confirmed = (F.col("digest") == F.col("rule_digest")) & F.startswith(
        "path", "rule_path"
    )
    # With the id in the key, the pages of a very common URL spread over all tasks.
    page = F.struct("id", "host", "path")
    decided = (
        hits.filter(confirmed)
        .groupBy("id", "host", "path")
        .agg(F.max("precedence").alias("best"))
    )
    judged = parsed.withColumn("page", page).join(
        decided.select(page.alias("page"), "best"), "page", "left"
    )
    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "best.rule",
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
