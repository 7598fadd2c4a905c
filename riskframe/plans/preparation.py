"""Transform the feature table into model input for training data and incoming applications."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets
from riskframe.functions.sqltext import assign, named_columns
from riskframe.models.preprocessing import (
    DesignMatrix,
    FeaturePreparation,
    MissingValueImputer,
    PreparationModel,
)
from riskframe.operators import bands, categories, splitting
from riskframe.operators.cleaning import select_columns
from riskframe.operators.history import filter_rollups_by_keys
from riskframe.operators.profiling import table_overview
from riskframe.operators.quantiles import approx_quantiles, equal_frequency_cuts
from riskframe.operators.reshaping import latest_per_key
from riskframe.plans.features import (
    FEATURE_TABLE,
    clean_applications,
    clean_messages,
    build_history_rollups,
    get_or_build_feature_table,
)
from riskframe.presets import (
    CATEGORICAL_FEATURES,
    FEED_KEY,
    KEY,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from riskframe.runtime import releases_intermediates, run_concurrently
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, materialize

MODELLING_TABLE = "modelling"

Recodings = Mapping[str, Mapping[str, str]]


def fit_preparation(
    features: DataFrame,
    names: Sequence[str] = MODEL_FEATURES,
    recodings: Recodings = presets.RECODINGS,
) -> PreparationModel:
    """Fit the recoding and median imputation step for the feature columns in ``names``."""
    return FeaturePreparation(names, recodings, presets.MEDIAN_IMPUTED_COLUMNS).fit(
        features
    )


def modelling_table(
    features: DataFrame,
    names: Sequence[str] = MODEL_FEATURES,
    recodings: Recodings = presets.RECODINGS,
) -> DataFrame:
    """Return the key, the preprocessed features in ``names`` and the label for all labelled rows."""
    labelled_df = select_columns(
        features.filter(f"{LABEL} IS NOT NULL"), [KEY, *names, LABEL]
    )
    return fit_preparation(labelled_df, names, recodings).transform(labelled_df)


def resolve_modelling_table(raw: RawTables, output: TableFolder) -> DataFrame:
    """Read the saved modelling table, or derive it without saving, using the saved feature table if present."""
    if output.has(MODELLING_TABLE):
        return output.read(MODELLING_TABLE).drop("split", "fold")
    return (
        modelling_table(get_or_build_feature_table(raw, output))
        if output.has(FEATURE_TABLE)
        else ModelInput(raw).training
    )


def get_or_build_modelling_table(raw: RawTables, output: TableFolder) -> DataFrame:
    """Return the saved modelling table, building and writing it first if missing."""
    modelling_df = resolve_modelling_table(raw, output)
    return (
        modelling_df
        if output.has(MODELLING_TABLE)
        else output.write(MODELLING_TABLE, modelling_df)
    )


class ModelInput:
    """The features in ``names``, preprocessed identically for training rows and feed messages.

    Jobs that later impute all missing values with medians of the full training data can pass
    ``fill_gaps=False`` to get the same values with one fewer pass over the data.
    """

    def __init__(
        self,
        raw: RawTables,
        names: Sequence[str] = MODEL_FEATURES,
        fill_gaps: bool = True,
    ):
        self.raw, self.names = raw, names
        applications, bureau, previous = raw.loan_tables
        self.rollups = build_history_rollups(bureau, previous)
        selected_df = select_columns(
            clean_applications(applications, self.rollups), [KEY, *names, LABEL]
        )
        imputed_columns = presets.MEDIAN_IMPUTED_COLUMNS if fill_gaps else ()
        self.preparation = FeaturePreparation(
            names, presets.RECODINGS, imputed_columns
        ).fit(selected_df)
        self.training = self.preparation.transform(selected_df)

    @cached_property
    def incoming(self) -> DataFrame:
        cleaned_df = clean_messages(self.raw.feed, self.rollups)
        return self.preparation.transform(
            select_columns(cleaned_df, [FEED_KEY, KEY, *self.names])
        )


def with_split(applications: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """Add the 80/20 ``split`` and five-fold cross-validation ``fold`` columns shared by all models."""
    return splitting.stratify(applications, KEY, LABEL, seed=seed)


@releases_intermediates
def prepare_features(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    recodings: Recodings = presets.RECODINGS,
) -> DataFrame:
    """Build the modelling table from the saved feature table, and write it with an overview report."""
    output = TableFolder(spark, destination)
    features_df = get_or_build_feature_table(RawTables(spark, source), output)
    modelling_df = output.write(
        MODELLING_TABLE, modelling_table(features_df, features, recodings)
    )
    output.write("modelling_overview", table_overview(modelling_df.drop(KEY)))
    return modelling_df


def prepare_feed_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the model features for every feed message, imputed with the training medians."""
    return ModelInput(RawTables(spark, source)).incoming


def prepared_table_overview(spark: SparkSession, source: str) -> DataFrame:
    """Report the modelling table's shape and each column's type, missing values and cardinality."""
    return table_overview(ModelInput(RawTables(spark, source)).training.drop(KEY))


def collapse_rare_levels(spark: SparkSession, source: str) -> DataFrame:
    """Replace income and organization types that have fewer than 500 applications with 'Other'."""
    columns = ["name_income_type", "organization_type"]
    return categories.collapse_rare(
        RawTables(spark, source).applications.select(KEY, *columns), columns
    )


def encode_categories(spark: SparkSession, source: str) -> DataFrame:
    """Label-encode the string features in sorted order, independent of frequency and row order."""
    text_features_df = ModelInput(
        RawTables(spark, source), presets.TEXT_FEATURES
    ).training.drop(LABEL)
    return categories.encode_sorted(text_features_df, presets.TEXT_FEATURES)


def impute_features(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing feature values in feed messages with the training median or mode."""
    model_input = ModelInput(RawTables(spark, source), fill_gaps=False)
    imputer = MissingValueImputer(NUMERIC_FEATURES, CATEGORICAL_FEATURES).fit(
        model_input.training
    )
    double_casts = {name: f"double({name})" for name in NUMERIC_FEATURES}
    return imputer.transform(assign(model_input.incoming.drop(KEY), **double_casts))


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Standardize the feed's numeric features using the training mean and standard deviation."""
    model_input = ModelInput(
        RawTables(spark, source), NUMERIC_FEATURES, fill_gaps=False
    )
    return (
        DesignMatrix(NUMERIC_FEATURES)
        .fit(model_input.training)
        .standardize(model_input.incoming.drop(KEY))
    )


def one_hot_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each feed message's active one-hot indicators, using the categories seen in training."""
    model_input = ModelInput(RawTables(spark, source), CATEGORICAL_FEATURES)
    design_model = DesignMatrix(categorical=CATEGORICAL_FEATURES).fit(
        model_input.training
    )
    encoded_columns = named_columns(
        active=design_model.active_indicators(), width=str(len(design_model.terms))
    )
    return model_input.incoming.select(FEED_KEY, *encoded_columns)


def design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the logistic model's design matrix, with feature counts before and after encoding."""
    train_df = ModelInput(RawTables(spark, source), fill_gaps=False).training
    design_model = DesignMatrix(NUMERIC_FEATURES, CATEGORICAL_FEATURES).fit(train_df)
    matrix_columns = named_columns(
        features=design_model.as_array(),
        width_before=str(len(MODEL_FEATURES)),
        width_after=str(len(design_model.terms)),
    )
    return train_df.select(KEY, LABEL, *matrix_columns)


def approx_feature_medians(spark: SparkSession, source: str) -> DataFrame:
    """Estimate numeric feature medians for imputation using quantile sketches, within 0.1% rank error."""
    train_df = ModelInput(RawTables(spark, source), NUMERIC_FEATURES).training
    medians_df = approx_quantiles(
        train_df, NUMERIC_FEATURES, {"approx_median": 0.5}, rank_error=0.001
    )
    return medians_df.withColumnRenamed("variable", "feature")


def numeric_band_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Bin each numeric feature at its exact deciles and compute the default rate per bin."""
    train_df = materialize(
        ModelInput(RawTables(spark, source), NUMERIC_FEATURES).training
    )
    return bands.rate_by_band(
        train_df, equal_frequency_cuts(train_df, NUMERIC_FEATURES), LABEL
    )


def feed_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Measure feature drift (PSI) between the training data and the latest feed message per application."""
    model_input = ModelInput(RawTables(spark, source))
    latest_df = latest_per_key(model_input.raw.feed, KEY, presets.FEED_RECENCY_COLUMNS)
    cleaned_df = select_columns(
        clean_applications(
            latest_df,
            filter_rollups_by_keys(model_input.raw.feed, model_input.rollups, KEY),
        ),
        MODEL_FEATURES,
    )
    train_df, feed_df = run_concurrently(
        spark,
        lambda: materialize(model_input.training),
        lambda: materialize(model_input.preparation.transform(cleaned_df)),
    )
    cut_points = equal_frequency_cuts(train_df, NUMERIC_FEATURES)
    return bands.population_stability(
        train_df, feed_df, cut_points, CATEGORICAL_FEATURES
    )


def stratified_folds(
    spark: SparkSession, source: str, seed: int = presets.SEED
) -> DataFrame:
    """Assign each application to a split and each training row to one of five folds, stratified by label."""
    return with_split(RawTables(spark, source).applications.select(KEY, LABEL), seed)


def stratified_split(
    spark: SparkSession, source: str, seed: int = presets.SEED
) -> DataFrame:
    """Return a reproducible 80/20 train/test split, stratified by label."""
    return stratified_folds(spark, source, seed).drop("fold")


def split_summary(
    spark: SparkSession, source: str, seed: int = presets.SEED
) -> DataFrame:
    """Return the row count and default rate of the training and test sets."""
    return splitting.summarize_split(stratified_split(spark, source, seed), LABEL)


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each application's sample weight under balanced and fixed positive-class weighting."""
    labels = RawTables(spark, source).applications.select(KEY, LABEL)
    return assign(
        labels,
        balanced_weight=splitting.balanced_weight(
            splitting.class_counts(labels, LABEL), LABEL
        ),
        fixed_weight=splitting.positive_weight_expr(
            presets.DEFAULT_CLASS_WEIGHT, LABEL
        ),
    )
