"""Run the portfolio pipeline in stages, storing each output so that an interrupted run can resume."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import literal, map_lookup, is_in
from riskframe.operators.profiling import table_shapes
from riskframe.operators.reshaping import preview_cells, union_all
from riskframe.plans.evaluation import champion_predictions
from riskframe.plans.features import FEATURE_TABLE, feature_table, read_feature_table
from riskframe.plans.modelling import PREDICTION_TABLE
from riskframe.plans.preparation import MODELLING_TABLE, modelling_table
from riskframe.plans.segmentation import SEGMENT_TABLE, segment
from riskframe.presets import KEY
from riskframe.runtime import releases_intermediates
from riskframe.sources.files import get_commit_time
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that writes ``table``. ``build`` receives its ``inputs``, or the raw tables if it has none."""

    name: str
    table: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    preview_rows: int = 5

    def is_finished(self, output: TableFolder) -> bool:
        """Return whether the table and its inputs are committed and no input is newer than the table."""
        commit_times = [
            get_commit_time(output.spark, output.path(name))
            for name in (self.table, *self.inputs)
        ]
        return None not in commit_times and commit_times[0] == max(commit_times)

    def read(self, output: TableFolder) -> DataFrame:
        """Read the stage's output table. The feature table includes any merged updates."""
        return (
            read_feature_table(output)
            if self.table == FEATURE_TABLE
            else output.read(self.table)
        )

    def run(
        self,
        raw_tables: RawTables,
        output: TableFolder,
        upstream_tables: Mapping[str, DataFrame],
    ) -> DataFrame:
        """Build and write the stage's table, taking its inputs from ``upstream_tables``."""
        return output.write(
            self.table,
            self.build(
                *[upstream_tables[name] for name in self.inputs] or [raw_tables]
            ),
        )


PORTFOLIO_STAGES = (
    Stage("build_feature_table", FEATURE_TABLE, feature_table, preview_rows=3),
    Stage(
        "prepare_features",
        MODELLING_TABLE,
        modelling_table,
        (FEATURE_TABLE,),
        preview_rows=3,
    ),
    Stage("prediction_table", PREDICTION_TABLE, champion_predictions),
    Stage(
        "segment_portfolio", SEGMENT_TABLE, segment, (MODELLING_TABLE, PREDICTION_TABLE)
    ),
)


@releases_intermediates
def run_stages(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    stages: Sequence[Stage] = PORTFOLIO_STAGES,
) -> DataFrame:
    """Start or resume the pipeline and return a summary of each stage's output table.

    Finished stages are skipped and reported as ``reused``. All others are rerun, overwriting any
    partial output. Use a new destination when the raw data changes.
    """
    raw_tables = RawTables(spark, source)
    output = TableFolder(spark, destination)
    stage_tables, reused_stages = {}, []
    for stage in stages:
        if stage.is_finished(output):
            stage_tables[stage.table] = stage.read(output)
            reused_stages.append(stage.name)
        else:
            stage_tables[stage.table] = stage.run(raw_tables, output, stage_tables)

    stage_order = {
        stage.name: position for position, stage in enumerate(stages, start=1)
    }
    return table_shapes(
        {stage.name: stage_tables[stage.table] for stage in stages}
    ).selectExpr(
        "table_name AS stage",
        f"{map_lookup('table_name', stage_order)} AS stage_order",
        f"{is_in('table_name', reused_stages)} AS reused",
        "* EXCEPT (table_name)",
    )


@releases_intermediates
def preview_stage_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the first rows by key of each stage table, in long format. Only missing tables are built."""
    raw_tables = RawTables(spark, source)
    output = TableFolder(spark, destination)
    stage_tables = {}
    for stage in PORTFOLIO_STAGES:
        stage_tables[stage.table] = (
            stage.read(output)
            if output.has(stage.table)
            else stage.run(raw_tables, output, stage_tables)
        )
    previews = {
        stage.name: preview_cells(stage_tables[stage.table], KEY, stage.preview_rows)
        for stage in PORTFOLIO_STAGES
    }
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in previews.items()
    )
