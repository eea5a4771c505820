"""Score student rows for dropout risk as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almoner.risk.features import feature_columns
from almoner.risk.metrics import PROBABILITY, risk_tier
from almoner.risk.models import RiskModel
from almoner.sources.store import TableStore
from almoner.streaming.batches import start_publishing
from almoner.warehouse.conform import conform_student_rows

ROW_SCORES_TABLE = "student_row_scores"
ROW_SCORE_COLUMNS = {
    "student_id": "string",
    "load_batch_id": "string",
    PROBABILITY: "double",
    "risk_tier": "string",
}


def start_scoring(
    store: TableStore,
    model: RiskModel,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each staged student row independently, without deduplicating by student, and append the results."""
    store.create({ROW_SCORES_TABLE: ROW_SCORE_COLUMNS})
    features = conform_student_rows(stream).select(
        "student_id", "load_batch_id", *feature_columns()
    )
    scores = (
        model.predict(features)
        .withColumn("risk_tier", risk_tier())
        .select(*ROW_SCORE_COLUMNS)
    )
    return start_publishing(
        scores,
        store,
        lambda batch: [store.appending(ROW_SCORES_TABLE, batch)],
        checkpoint,
        every,
    )
