"""Brute-force, single-machine reference implementations of results that are hard to write in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from decimal import Decimal
from fractions import Fraction
from itertools import count

import numpy as np

from swaptally.jobs import render_sql
from tests.comparison import fetch_sql_records


def load_position_histories(
    data_dir: str,
) -> dict[tuple, list[tuple[bool, Decimal, Fraction]]]:
    """Return each position's ordered trades as (is_buy, token amount, USD price per token)."""
    trades = fetch_sql_records(
        data_dir,
        f"""FROM ({render_sql("timed_trades")}) WHERE token_mint <> '' AND volume_usd IS NOT NULL
        ORDER BY place, buy DESC, token_amount, volume_usd""",
    )
    histories = defaultdict(list)
    for trade in trades:
        price = Fraction(trade["volume_usd"]) / Fraction(trade["token_amount"])
        histories[trade["trader"], trade["token_mint"]].append(
            (trade["buy"], trade["token_amount"], price)
        )
    return histories


def first_in_first_out(history: list) -> tuple:
    lots = deque()
    matched = unmatched = proceeds = cost = 0
    for is_buy, quantity, price in history:
        if is_buy:
            lots.append((quantity, price))
            continue
        while quantity and lots:
            lot_quantity, lot_price = lots.popleft()
            sold_quantity = min(quantity, lot_quantity)
            if sold_quantity < lot_quantity:
                lots.appendleft((lot_quantity - sold_quantity, lot_price))
            quantity -= sold_quantity
            matched += sold_quantity
            proceeds += Fraction(sold_quantity) * price
            cost += Fraction(sold_quantity) * lot_price
        unmatched += quantity
    open_cost = sum(
        Fraction(lot_quantity) * lot_price for lot_quantity, lot_price in lots
    )
    open_quantity = sum(lot_quantity for lot_quantity, _ in lots)
    return (
        matched,
        unmatched,
        open_quantity,
        float(proceeds),
        float(cost),
        float(open_cost),
    )


def average_cost(history: list) -> tuple:
    open_quantity = cost_basis = proceeds = cost = 0
    for is_buy, quantity, price in history:
        if is_buy:
            open_quantity += quantity
            cost_basis += Fraction(quantity) * price
        elif open_quantity:
            sold_quantity = min(quantity, open_quantity)
            sold_cost = cost_basis * Fraction(sold_quantity) / Fraction(open_quantity)
            open_quantity -= sold_quantity
            cost_basis -= sold_cost
            cost += sold_cost
            proceeds += Fraction(sold_quantity) * price
    return (
        open_quantity,
        float(cost_basis / Fraction(open_quantity)) if open_quantity else None,
        float(proceeds),
        float(cost),
    )


def solve_page_rank(nodes, edges) -> dict:
    """Compute PageRank scores by solving the linear system directly."""
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(
                coefficients, np.full(len(index), 0.15 / len(index))
            ).tolist(),
        )
    )


def compute_rotation_rank(data_dir: str) -> list[tuple]:
    trades = fetch_sql_records(
        data_dir,
        f"""FROM ({render_sql("timed_trades")}) WHERE token_mint <> '' AND trader <> ''
        ORDER BY trader, place, buy, token_mint""",
    )
    edges = [
        (previous["token_mint"], current["token_mint"], 1)
        for previous, current in zip(trades, trades[1:])
        if previous["trader"] == current["trader"]
        and previous["token_mint"] != current["token_mint"]
        if current["buy"] and not previous["buy"]
    ]
    scores = solve_page_rank({trade["token_mint"] for trade in trades}, edges)
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    return [
        (token, in_degree[token], out_degree[token], score)
        for token, score in scores.items()
    ]


def compute_routed_prices(data_dir: str) -> list[tuple]:
    swaps = fetch_sql_records(
        data_dir,
        """FROM trades WHERE least(amount_in, amount_out) > 0
        AND source_mint NOT IN ('', destination_mint) AND destination_mint <> ''""",
    )
    pairs = defaultdict(lambda: defaultdict(list))
    for swap in swaps:
        source = swap["source_mint"]
        destination = swap["destination_mint"]
        pairs[source][destination].append(
            (swap["slot"], swap["amount_in"], swap["amount_out"])
        )
        pairs[destination][source].append(
            (swap["slot"], swap["amount_out"], swap["amount_in"])
        )
    latest_sol_quote = max(
        (swap["slot"], swap["sol_usd_price"])
        for swap in swaps
        if swap["sol_usd_price"] > 0
    )
    priced = {
        anchor["mint"]: (
            0,
            None,
            float(latest_sol_quote[1]) if anchor["symbol"] == "WSOL" else 1.0,
        )
        for anchor in fetch_sql_records(data_dir, "FROM anchors")
    }
    for hops in count(1):
        frontier = {}
        for mint in pairs.keys() - priced.keys():
            if neighbors := sorted(pairs[mint].keys() & priced.keys()):
                via = max(neighbors, key=lambda neighbor: len(pairs[mint][neighbor]))
                latest_swaps = [
                    row
                    for row in pairs[mint][via]
                    if row[0] == max(pairs[mint][via])[0]
                ]
                exchange_rate = sum(row[2] for row in latest_swaps) / sum(
                    row[1] for row in latest_swaps
                )
                frontier[mint] = (hops, via, priced[via][2] * float(exchange_rate))
        if not frontier:
            return [(mint, *priced.get(mint, [None] * 3)) for mint in pairs]
        priced.update(frontier)
