import pytest

from riskframe.operators import splitting
from riskframe.plans import preparation
from tests.support import make_df, rows


def assert_exact_split_sizes(split_df, label_col: str) -> None:
    for _, group in split_df.toPandas().groupby(label_col, dropna=False):
        assert (group.split == "test").sum() == round(len(group) / 5)
        assert (group.fold.isna() == (group.split == "test")).all()
        fold_sizes = [(group.fold == fold).sum() for fold in range(1, 6)]
        assert (
            sum(fold_sizes) == group.fold.count()
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_split_sizes_are_exact_for_large_rare_and_null_classes(spark):
    label_expr = "CASE WHEN id < 1 THEN 7 WHEN id < 4 THEN NULL WHEN id < 12 THEN 8 ELSE int(id % 13 = 0) END AS y"
    assert_exact_split_sizes(
        splitting.stratify(spark.range(20_003).selectExpr("id", label_expr), "id", "y"),
        "y",
    )


def test_split_is_independent_of_pass_count_and_partitioning(spark, monkeypatch):
    df = spark.range(3000).selectExpr("string(id) AS id", "id % 2 AS y")
    expected = rows(splitting.stratify(df, "id", "y"))
    monkeypatch.setattr(splitting, "BITS_PER_PASS", 2)
    assert rows(splitting.stratify(df.repartition(7), "id", "y")) == expected


@pytest.mark.parametrize(
    ("share", "expected"), [(0, [("train", 4)]), (1, [("test", 4)])]
)
def test_allows_empty_train_or_test_split(spark, share, expected):
    split_df = splitting.stratify(
        spark.range(4).selectExpr("id", "0 AS y"), "id", "y", test_share=share
    )
    assert rows(split_df.groupBy("split").count()) == expected


def test_duplicate_keys_get_same_split_and_fold(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS id", "0 AS y")
    split_df = splitting.stratify(df, "id", "y")
    assert split_df.count() == 9000 and split_df.where("id = 0").distinct().count() == 1
    assert splitting.stratify(make_df(spark, "id int, y int"), "id", "y").isEmpty()


def test_split_depends_on_seed_and_is_uncorrelated_with_id(spark, tables):
    folds_df = preparation.stratified_folds(spark, tables)
    assert_exact_split_sizes(folds_df, "target")
    assert rows(preparation.stratified_split(spark, tables)) == rows(
        folds_df.drop("fold")
    )
    assert (
        abs(folds_df.selectExpr("corr(sk_id_curr, coalesce(fold, 0))").first()[0])
        < 0.06
    )

    reseeded_df = preparation.stratified_folds(spark, tables, seed=13)
    assert_exact_split_sizes(reseeded_df, "target")
    test_df = folds_df.where(splitting.TEST_FILTER)
    assert test_df.intersect(reseeded_df).count() < 0.3 * test_df.count()
