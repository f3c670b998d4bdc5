"""Batch processing of endpoint requests by joining a request table to the marts.

Requests are heavily skewed toward hot keys, so every join here is a `lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.json_text import response_body
from swaptally.models.catalog import Models
from swaptally.models.endpoints import MARTS, Endpoints
from swaptally.models.marts import canonical_pair
from swaptally.operators.joins import lookup_join, union_all


def is_servable(anchors: Anchors) -> Column:
    """Check that a request targets a known endpoint and, for pair lookups, includes an anchor."""
    endpoint = F.col("endpoint")
    has_anchor = anchors.is_anchor("mint") | anchors.is_anchor("mint_b")
    return (
        endpoint.isNotNull()
        & endpoint.isin(*MARTS)
        & ((endpoint != "pair_price") | has_anchor)
    )


def rejected_requests(requests_df: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the requests that no endpoint can serve."""
    return requests_df.where(~is_servable(anchors))


def answer_requests(requests_df: DataFrame, models: Models, endpoint: str) -> DataFrame:
    """Return `request_id` and the response fields for each request to `endpoint` with a result."""
    return _resolve_requests(requests_df, models, endpoint).where("found").drop("found")


def build_responses(requests_df: DataFrame, models: Models) -> DataFrame:
    """Return each request's `status` (ok, not_found or rejected) and, if ok, its JSON `body`."""
    rejected_df = rejected_requests(requests_df, models.anchors).selectExpr(
        "request_id", "'rejected' AS status", "CAST(NULL AS STRING) AS body"
    )
    response_dfs = (
        _render_responses(_resolve_requests(requests_df, models, endpoint))
        for endpoint in MARTS
    )
    return union_all([*response_dfs, rejected_df])


def _resolve_requests(
    requests_df: DataFrame, models: Models, endpoint: str
) -> DataFrame:
    """Left-join an endpoint's valid requests to its mart, adding response fields and `found`."""
    keys, fields, _ = MARTS[endpoint]
    valid_df = requests_df.where(
        (F.col("endpoint") == endpoint) & is_servable(models.anchors)
    )
    key_cols = canonical_pair("mint", "mint_b") if endpoint == "pair_price" else keys
    mart_df = Endpoints(models).mart(endpoint).withColumn("found", F.lit(True))
    resolved_df = lookup_join(
        valid_df.select("request_id", *key_cols), mart_df, keys, "left"
    )
    if endpoint == "trader_stats":
        zero_filled_cols = {field: F.expr(f"if(found, {field}, 0)") for field in fields}
        resolved_df = resolved_df.withColumns(
            {**zero_filled_cols, "found": F.lit(True)}
        )
    return resolved_df.select("request_id", *fields, "found")


def _render_responses(resolved_df: DataFrame) -> DataFrame:
    found = F.col("found")
    body = response_body(resolved_df.drop("request_id", "found").schema)
    return resolved_df.select(
        "request_id",
        *alias_columns(
            status=F.when(found, "ok").otherwise("not_found"), body=F.when(found, body)
        ),
    )
