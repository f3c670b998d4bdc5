"""Serving: answer logged requests from persisted states and publish marts for downstream use.

States that already exist in the output directory are served as is; missing ones are built first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.models import request_log
from swaptally.models.catalog import Models
from swaptally.models.endpoints import (
    MARTS,
    PNL_FIELDS,
    PRICE_FIELDS,
    STATS_FIELDS,
    Endpoints,
    PublishedMarts,
)
from swaptally.models.marts import QUOTE_COLUMNS
from swaptally.models.states import (
    MARKET_STATE,
    SERVED_STATES,
    TOKEN_STATE,
    TRADER_STATE,
    TRADER_TOTALS,
)
from swaptally.operators.joins import union_all
from swaptally.plans.build import load_or_build_models
from swaptally.plans.refresh import merge_inserts
from swaptally.plans.warehouse import Warehouse
from swaptally.sources.releases import Releases
from swaptally.sources.scratch import output_folder
from swaptally.sources.tables import publish

logger = logging.getLogger(__name__)

ENDPOINT_MARTS = "endpoint_marts"
PRICE_EXPORT = "price_marts_json"

_EXPORTED_KEYS = {"market_prices": "market", "token_prices": "token_mint"}


def publish_marts(models: Models, output_dir: str) -> None:
    """Publish all five endpoint marts, sorted by key, atomically replacing the previous release."""
    marts = {
        name: mart.derive(models).orderBy(*mart.keys) for name, mart in MARTS.items()
    }
    Releases(
        models.staged_trades.sparkSession, f"{output_dir}/{ENDPOINT_MARTS}"
    ).publish(marts)


def published_endpoints(
    spark: SparkSession, output_dir: str, anchors: Anchors
) -> Endpoints:
    """Return endpoints that each read only their own mart from the latest release."""
    marts = Releases(spark, f"{output_dir}/{ENDPOINT_MARTS}").read()
    return Endpoints(PublishedMarts(marts, anchors))


def market_price_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all market price requests."""
    data = Dataset(spark, data_dir)
    models = load_or_build_models(data, output_dir, MARKET_STATE)
    return request_log.answer_requests(data.requests, models, "market_price")


def token_price_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all token price requests."""
    data = Dataset(spark, data_dir)
    models = load_or_build_models(data, output_dir, TOKEN_STATE)
    return request_log.answer_requests(data.requests, models, "token_price")


def pair_price_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all pair requests, and keep those without an anchor in `unanchored_pair_requests`."""
    data = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    requests = data.requests.where("endpoint = 'pair_price'")
    unanchored = request_log.rejected_requests(requests, data.anchors)
    publish(unanchored, f"{output_path}/unanchored_pair_requests")
    models = load_or_build_models(data, output_path, MARKET_STATE)
    return request_log.answer_requests(requests, models, "pair_price")


def trader_stats_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all trader statistics requests, returning zeros for unknown traders."""
    data = Dataset(spark, data_dir)
    models = load_or_build_models(data, output_dir, TRADER_TOTALS)
    return request_log.answer_requests(data.requests, models, "trader_stats")


def trader_pnl_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all requests for a trader's realized PnL in a given token."""
    data = Dataset(spark, data_dir)
    models = load_or_build_models(data, output_dir, TRADER_STATE, TOKEN_STATE)
    return request_log.answer_requests(data.requests, models, "trader_pnl")


def api_json_responses_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the logged requests for all endpoints and write the responses as JSON Lines."""
    data = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    responses = request_log.build_responses(
        data.requests, load_or_build_models(data, output_path, *SERVED_STATES)
    )
    return publish(responses, f"{output_path}/responses", "json")


def publish_endpoint_marts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mart per endpoint, merge the inserts, and atomically replace all five marts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.of(data, output_dir)
    is_first_run = not any(table.exists() for table in warehouse.tables.values())
    warehouse.start()
    # States written by earlier jobs may be out of sync until the inserts have been merged.
    if is_first_run:
        publish_marts(warehouse.models(), warehouse.folder)
    merge_inserts(data, *warehouse.tables.values())
    publish_marts(warehouse.models(), warehouse.folder)
    return _union_marts(published_endpoints(spark, warehouse.folder, data.anchors))


def price_marts_json_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both price marts as JSON Lines, log their paths, and return the exported rows."""
    models = load_or_build_models(Dataset(spark, data_dir), output_dir)
    exports = Releases(
        spark, f"{output_folder(spark, output_dir)}/{PRICE_EXPORT}", "json"
    )
    exports.publish({mart: models[mart] for mart in _EXPORTED_KEYS})
    for mart, location in exports.locations().items():
        logger.info("%s: %s", mart, location)
    return union_all(
        df.select(
            *alias_columns(mart=F.lit(mart), mart_key=_EXPORTED_KEYS[mart]),
            *QUOTE_COLUMNS,
            "last_updated",
        )
        for mart, df in exports.read().items()
    )


def _union_marts(endpoints: Endpoints) -> DataFrame:
    """Union all five marts, filling fields that belong to other endpoints with null."""

    def select_with_common_keys(endpoint: str) -> DataFrame:
        first_key, second_key, *_ = (*MARTS[endpoint].keys, F.lit(""))
        key_columns = alias_columns(
            endpoint=F.lit(endpoint), key_1=first_key, key_2=second_key
        )
        return endpoints.mart(endpoint).select(*key_columns, *MARTS[endpoint].fields)

    combined = union_all(map(select_with_common_keys, MARTS), allow_missing=True)
    return combined.select(
        "endpoint", "key_1", "key_2", *PRICE_FIELDS, *STATS_FIELDS, *PNL_FIELDS
    )
