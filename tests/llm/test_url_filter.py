import random
import re

import pytest

from riskframe.llm.queries import url_verdicts
from riskframe.llm.queries_sql import URL_VERDICTS
from riskframe.llm.url_filter import RULE_SCHEMA, evaluate_url_rules
from tests.llm.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

URLS_SCHEMA = "page_id bigint, url string"

# Synthetic test cases for malformed and misleading URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://a.b",
    "http://A.B/X",
    "http://É.b/",
    "http://xa.b/x/?q=/y/#z",
]
EDGE_CASE_URLS += [
    "http://a.b:80/",
    "http://.b//",
    "http://a.b./x",
    "x?u=http://b/x\n/://a",
]
EDGE_CASE_URLS += [f"http://{'a.' * 9000}b{'/x' * 9000}"]


def reference_filter_result(page_id, url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(rule_host + path_prefix),
            action == "block",
            len(rule_host),
            rule_host + path_prefix,
            action,
        )
        for action, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("settings", [{}, {"prefix_bytes": 1, "broadcast_bytes": 0}])
def test_results_match_brute_force_despite_prefix_collisions(
    spark, like_a_cluster, settings
):
    rng = random.Random(1)

    def generate_host_and_path(max_length):
        labels = rng.choices("abc", k=rng.randint(1, max_length))
        path_chars = rng.choices("xy/", k=rng.randint(0, max_length))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ] + [("block", "a.b", "")]
    rows = [
        *enumerate(
            EDGE_CASE_URLS
            + ["https://" + "".join(generate_host_and_path(5)) for _ in range(600)]
        ),
        (None, "http://b/"),
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    rows += rows[:20] + rows[-1:]
    pages = with_conflicting_columns(
        create_df(spark, rows, URLS_SCHEMA), "host", "prefix", "verdict", "page"
    )
    result_df = evaluate_url_rules(
        pages, create_df(spark, rules * 2 + invalid_rules, RULE_SCHEMA), **settings
    )
    assert to_multiset(result_df) == to_multiset(
        reference_filter_result(*row, rules) for row in rows
    )


def test_empty_rules_use_default_action_and_empty_input_returns_no_rows(spark):
    pages = create_df(spark, [(1, "http://a/")], URLS_SCHEMA)
    rules = create_df(spark, [("block", "A", None)], RULE_SCHEMA)
    assert evaluate_url_rules(pages, rules.limit(0), default="block").collect() == [
        (1, "a", "/", None, "block")
    ]
    assert evaluate_url_rules(pages, rules).collect() == [(1, "a", "/", "a", "block")]
    assert evaluate_url_rules(pages.limit(0), rules).count() == 0


def test_job_matches_sql_without_python_operators(spark, tables):
    result_df = url_verdicts(spark, tables)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_executed_plan(result_df))
    assert_matches_sql(result_df, URL_VERDICTS, tables)
