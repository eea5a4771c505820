"""Late-arriving donors: donations reference the Unknown donor and are rekeyed once their donor is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from almoner.operators.constraints import ConstraintError, recording_offenders
from almoner.operators.lookup import lookup
from almoner.operators.merge import (
    CREATED_AT,
    UNKNOWN_KEY,
    UPDATED_AT,
    Merge,
    update_rows,
)
from almoner.ops.run_log import Run
from almoner.warehouse.facts import (
    dated_gifts,
    build_fact_rules,
    join_donations_to_donors,
    merge_fact,
)
from almoner.warehouse.model import DIM_DONOR, FACT_DONATION
from almoner.warehouse.tables import Warehouse


def merge_donations_point_in_time(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Merge multiple donation loads at once, resolving each donor key as of the donation's load time.

    The result is the same as merging the loads sequentially, with donors merged before donations in each load.
    """
    donations = dated_gifts(
        warehouse, join_donations_to_donors(staged, _get_donor_load_times(warehouse))
    )
    as_of_key = when(
        col("donor_loaded_at") <= col(UPDATED_AT), col("donor_key")
    ).otherwise(UNKNOWN_KEY)
    return merge_fact(
        warehouse, FACT_DONATION, donations.withColumn("donor_key", as_of_key), staged
    )


def rekey_donations(warehouse: Warehouse, run: Run) -> DataFrame:
    """Reassign existing donations from the Unknown donor to late-arriving donors and return the updated rows.

    The update is published only if the donation count and total amount are unchanged.
    """
    store = warehouse.store
    donors = _get_donor_load_times(warehouse)
    is_unknown_donor = col("donor_key") == UNKNOWN_KEY
    with run.step(
        "rekey_gifts", f"dw.{FACT_DONATION.name}"
    ) as step, recording_offenders(store, run.batch_id):
        orphans = (
            warehouse.read(FACT_DONATION).where(is_unknown_donor).drop("donor_key")
        )
        matched = lookup(
            orphans.withColumn("donor_id", col("source_donor_id")),
            donors,
            "donor_id",
            how="inner",
        )
        result = update_rows(
            store,
            FACT_DONATION,
            matched,
            is_unknown_donor,
            build_fact_rules(warehouse, FACT_DONATION),
        )
        amount_deltas = result.written.select("amount").union(
            result.replaced.select(-col("amount"))
        )
        if result.inserted or amount_deltas.agg(F.sum("amount")).first()[0]:
            raise ConstraintError(
                "Moving gifts to their donors would change the number of gifts or their total"
            )
        store.publish(result.snapshot)
        step.rows_written = result.updated
    return lookup(result.written, donors, "donor_key").select(
        "donation_id",
        "donor_id",
        "amount",
        col(UPDATED_AT).alias("gift_loaded_at"),
        "donor_loaded_at",
    )


def _get_donor_load_times(warehouse: Warehouse) -> DataFrame:
    return warehouse.members(DIM_DONOR).select(
        "donor_id", "donor_key", col(CREATED_AT).alias("donor_loaded_at")
    )
