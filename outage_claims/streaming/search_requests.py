"""Search requests answered as they arrive, against a fixed tickets snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_claims.plans.search import batch_search
from outage_claims.sources.schemas import SEARCH_REQUESTS
from outage_claims.sources.store import BatchOutputs
from outage_claims.streaming.common import FILES_PER_TRIGGER, file_stream, run_stream

ANSWER_SCHEMA = (
    "request_id bigint, sr string, inc_number string, created string, resolved_time string, "
    "updated_resolved_time string, network string, product string, acc_name string, acc_num string, "
    "circ string, olo_tier string, resilience string, mrc decimal(18,2), currency string, sla_pct string, "
    "sla_amnt string, amnt_in_euro decimal(18,2), tttr_mins int, fault_mins int, sla_target_mins int, "
    "cust_delay_mins int, remarks string"
)


def answer_search_requests(spark: SparkSession, requests_folder: str, name_glob: str, tickets: DataFrame, catalogue: DataFrame,
                           answers_path: str, checkpoint: str,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Answer every request that has landed; returns all answers written so far.

    Each request is answered once: the file stream hands each request file
    to exactly one micro-batch, and a replayed micro-batch that already
    committed its answers is skipped.
    """
    outputs = BatchOutputs(spark, answers_path)

    def on_batch(requests: DataFrame, batch_id: int) -> None:
        outputs.write(batch_id, batch_search(tickets, catalogue, requests))

    run_stream(file_stream(spark, requests_folder, SEARCH_REQUESTS, name_glob, files_per_trigger), on_batch, checkpoint)
    return outputs.read(spark.createDataFrame([], ANSWER_SCHEMA).schema)
