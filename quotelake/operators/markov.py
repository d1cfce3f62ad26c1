"""First-order Markov transition matrices over per-symbol bar sequences.

``transition_matrix`` is the general estimator: it labels every bar with
the first true predicate of an ordered list (a default otherwise), pairs
each bar with the next one of its symbol, counts the pairs and divides.
The presets below are the three state models of the quote analytics.

Plan: labelling, pairing and counting all run over ``partitionBy(symbol)``,
so the counts reuse the window's shuffle; the partial aggregation of the
counts happens before any further exchange. Matrices hold at most
``states²`` rows per symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

DEFAULT_STATE = "level"

# States from the open against the previous bar's close.
OPEN_GAP_STATES = (
    ("up", "open > prev_close"),
    ("down", "open < prev_close"),
)

# States from the typical price against the previous bar's typical price.
TYPICAL_PRICE_STATES = (
    ("up", "olhc4 > prev_olhc4"),
    ("down", "olhc4 < prev_olhc4"),
)

# Seven bands of relative_oc = (open - close) / olhc4, compared as exact decimals;
# anything else, NULL included, is 'level'. An 'up' band is a day on which the
# price fell, because the ratio is built from open minus close.
RELATIVE_MOVE_STATES = (
    ("up_g_0.01", "relative_oc > 0.01"),
    ("up_b_0.01_0.005", "relative_oc > 0.005 and relative_oc <= 0.01"),
    ("up_b_0.005_0.0025", "relative_oc > 0.0025 and relative_oc <= 0.005"),
    ("down_b_0.005_0.0025", "relative_oc < -0.0025 and relative_oc >= -0.005"),
    ("down_b_0.01_0.005", "relative_oc < -0.005 and relative_oc >= -0.01"),
    ("down_g_0.01", "relative_oc < -0.01"),
)

MATRIX_COLUMNS = ("event", "next_event", "tuple_p", "transition_p")


def _window(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def _predicate(p: Column | str) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def previous_value(column: str, key: str = "symbol", order: str = "date") -> Column:
    """The previous bar's value of ``column``; the first bar takes its own.

    A NULL in the previous bar stays NULL.
    """
    w = _window(key, order)
    return F.when(F.row_number().over(w) == 1, F.col(column)).otherwise(F.lag(column).over(w))


def state_label(criteria: Sequence[tuple[str, Column | str]], default: str = DEFAULT_STATE) -> Column:
    """The label of the first true predicate, else ``default``; a NULL predicate is not true."""
    expr = None
    for label, predicate in criteria:
        cond = F.coalesce(_predicate(predicate), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label_states(bars: DataFrame, lookback_column: str,
                 criteria: Sequence[tuple[str, Column | str]], default: str = DEFAULT_STATE,
                 key: str = "symbol", order: str = "date", event_col: str = "event") -> DataFrame:
    """Add ``prev_<lookback_column>`` and the state label of every bar."""
    prev = f"prev_{lookback_column}"
    return (bars
            .withColumn(prev, previous_value(lookback_column, key, order))
            .withColumn(event_col, state_label(criteria, default)))


def adjacent_states(states: DataFrame, key: str = "symbol", order: str = "date",
                    event_col: str = "event") -> DataFrame:
    """Add ``prev_event`` and ``next_event``: the neighbours' labels (NULL at the ends)."""
    w = _window(key, order)
    return (states
            .withColumn("prev_event", F.lag(event_col).over(w))
            .withColumn("next_event", F.lead(event_col).over(w)))


def transition_counts(states: DataFrame, key: str = "symbol", order: str = "date",
                      event_col: str = "event") -> DataFrame:
    """Count transitions per symbol and state pair.

    ``count_per_event_tuple`` counts the pair, ``count_per_event`` the
    transitions leaving ``event`` and ``count_per_symbol`` all of the
    symbol's transitions (its bar count minus one).
    """
    w = _window(key, order)
    pairs = (states
             .select(key, F.col(event_col).alias("event"),
                     F.lead(event_col).over(w).alias("next_event"))
             .where(F.col("next_event").isNotNull()))
    counts = pairs.groupBy(key, "event", "next_event").agg(F.count("*").alias("count_per_event_tuple"))
    return (counts
            .withColumn("count_per_event",
                        F.sum("count_per_event_tuple").over(Window.partitionBy(key, "event")))
            .withColumn("count_per_symbol",
                        F.sum("count_per_event_tuple").over(Window.partitionBy(key))))


def transition_probabilities(counts: DataFrame, key: str = "symbol") -> DataFrame:
    """Joint (``tuple_p``) and conditional (``transition_p``) probability of each pair."""
    tuple_count = F.col("count_per_event_tuple").cast("double")
    return counts.select(
        key, "event", "next_event",
        (tuple_count / F.col("count_per_symbol")).alias("tuple_p"),
        (tuple_count / F.col("count_per_event")).alias("transition_p"))


def transition_matrix(bars: DataFrame, lookback_column: str,
                      criteria: Sequence[tuple[str, Column | str]], default: str = DEFAULT_STATE,
                      key: str = "symbol", order: str = "date") -> DataFrame:
    """General first-order Markov estimator over per-``key`` sequences ordered by ``order``.

    ``criteria`` is an ordered list of ``(label, predicate)``; predicates may
    read ``prev_<lookback_column>``, the previous bar's value (the first bar
    takes its own). Only observed pairs appear; a one-bar sequence gives no
    rows. ``tuple_p`` sums to 1 per key and ``transition_p`` to 1 per key and
    event.
    """
    states = label_states(bars, lookback_column, criteria, default, key, order)
    return transition_probabilities(transition_counts(states, key, order), key)


def classify_states(measured: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Every bar labelled under the three state models, in one window pass.

    ``measured`` holds the bars with ``olhc4`` and the exact ``relative_oc``
    (``features.with_price_measures``).
    """
    return (measured
            .withColumn("prev_close", previous_value("close", key, order))
            .withColumn("prev_olhc4", previous_value("olhc4", key, order))
            .select(key, order,
                    state_label(OPEN_GAP_STATES).alias("open_gap_state"),
                    state_label(TYPICAL_PRICE_STATES).alias("typical_price_state"),
                    state_label(RELATIVE_MOVE_STATES).alias("relative_move_state")))


def open_gap_matrix(bars: DataFrame) -> DataFrame:
    """States from each open against the previous close."""
    return transition_matrix(bars, "close", OPEN_GAP_STATES)


def typical_price_matrix(measured: DataFrame) -> DataFrame:
    """States from the change in ``olhc4`` against the previous bar."""
    return transition_matrix(measured, "olhc4", TYPICAL_PRICE_STATES)


def relative_move_matrix(measured: DataFrame) -> DataFrame:
    """Seven states from bands of the exact ``relative_oc``."""
    return transition_matrix(measured, "relative_oc", RELATIVE_MOVE_STATES)


def pooled_matrix(counts: DataFrame) -> DataFrame:
    """One matrix over all symbols from per-symbol transition counts.

    Pairs never span two symbols. The result has at most ``states²`` rows,
    so the final normalisation runs over that small table.
    """
    pooled = counts.groupBy("event", "next_event").agg(F.sum("count_per_event_tuple").alias("c"))
    c = F.col("c").cast("double")
    return pooled.select(
        "event", "next_event",
        (c / F.sum("c").over(Window.partitionBy())).alias("tuple_p"),
        (c / F.sum("c").over(Window.partitionBy("event"))).alias("transition_p"))


def matrix_by_period(states: DataFrame, period: Column, period_name: str,
                     key: str = "symbol", order: str = "date", event_col: str = "event") -> DataFrame:
    """Transition probabilities per key and period; a pair belongs to its first bar's period.

    States come from the whole history, so the first pair of a period may
    start from the previous period's state.
    """
    w = _window(key, order)
    pairs = (states
             .select(key, period.alias(period_name), F.col(event_col).alias("event"),
                     F.lead(event_col).over(w).alias("next_event"))
             .where(F.col("next_event").isNotNull()))
    counts = pairs.groupBy(key, period_name, "event", "next_event").agg(F.count("*").alias("c"))
    c = F.col("c").cast("double")
    return counts.select(
        key, period_name, "event", "next_event",
        (c / F.sum("c").over(Window.partitionBy(key, period_name))).alias("tuple_p"),
        (c / F.sum("c").over(Window.partitionBy(key, period_name, "event"))).alias("transition_p"))


def most_likely_next(matrix: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key and event, the next state of greatest ``transition_p``.

    Ties go to the smallest state name by code point.
    """
    w = Window.partitionBy(key, "event").orderBy(F.col("transition_p").desc(), F.col("next_event").asc())
    return (matrix
            .withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1")
            .select(key, "event", F.col("next_event").alias("predicted"),
                    F.col("transition_p").alias("probability")))


def complete_chain(matrix: DataFrame, key: str = "symbol") -> DataFrame:
    """Transition probabilities ``(key, a, b, p)`` over every state the key names.

    A state that appears only as ``next_event`` is absorbing: ``P(a, a) = 1``.
    """
    probs = matrix.select(key, F.col("event").alias("a"), F.col("next_event").alias("b"),
                          F.col("transition_p").alias("p"))
    targets = matrix.select(key, F.col("next_event").alias("a")).distinct()
    leaving = matrix.select(key, F.col("event").alias("a")).distinct()
    absorbing = (targets.join(leaving, [key, "a"], "left_anti")
                 .select(key, "a", F.col("a").alias("b"), F.lit(1.0).alias("p")))
    return probs.unionByName(absorbing)


def _multiply(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distributed product of two per-key matrices given as ``(key, a, b, p)`` rows."""
    lhs = left.select(key, "a", F.col("b").alias("_m"), F.col("p").alias("_p"))
    rhs = right.select(key, F.col("a").alias("_m"), "b", F.col("p").alias("_q"))
    return (lhs.join(rhs, [key, "_m"])
            .groupBy(key, "a", "b")
            .agg(F.sum(F.col("_p") * F.col("_q")).alias("p")))


def k_step_transition(matrix: DataFrame, k: int = 5, key: str = "symbol") -> DataFrame:
    """``P^k``: probability of each state ``k`` steps after each starting state.

    Computed by repeated squaring, about ``2 log2(k)`` distributed matrix
    products: a join on the intermediate state and a sum per
    ``(key, start, end)``. Each key holds at most ``states³`` joined rows per
    product. The chain is checkpointed to the shared checkpoint folder
    first. Only states reachable in exactly ``k`` steps appear.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    checkpoint_root(matrix.sparkSession)
    # Every product reads the chain again; cutting its lineage once keeps the
    # bars pipeline behind it from being recomputed for each product.
    power = complete_chain(matrix, key).checkpoint()
    result = None
    remaining = k
    while remaining:
        if remaining & 1:
            result = power if result is None else _multiply(result, power, key)
        remaining >>= 1
        if remaining:
            power = _multiply(power, power, key)
    return (result.select(key, F.col("a").alias("event"), F.col("b").alias("state"),
                          F.col("p").alias("probability"))
            .where("probability > 0"))


def stationary_distribution(matrix: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key, the long-run share of time in each state (Cesàro limit from a uniform start).

    Every state the key names gets a row, zeros included. A chain has at most
    ``states²`` entries, so each is gathered into one row; thousands of them
    are then solved with numpy in one batch.
    """
    entries = complete_chain(matrix, key).groupBy(key).agg(F.collect_list(F.struct("a", "b", "p")).alias("_c"))
    states = F.array_sort(F.array_distinct(F.concat("_c.a", "_c.b")))
    solved = entries.select(key, states.alias("state"),
                            _cesaro_solver()(states, "_c.a", "_c.b", "_c.p").alias("probability"))
    return solved.select(key, F.inline(F.arrays_zip("state", "probability")))


def _cesaro_solver():
    """A batch solver that python workers can run without importing this package.

    The long-run share of time starting from the uniform distribution: each
    closed communicating class gets its unique stationary distribution,
    transient states get none, and the starting mass of a transient state is
    split over the closed classes by its absorption probabilities.
    """
    def solve(states, starts, ends, chances):
        n = len(states)
        index = {s: i for i, s in enumerate(states)}
        P = np.zeros((n, n))
        for a, b, p in zip(starts, ends, chances):
            P[index[a], index[b]] += p
        reach = (P > 0) | np.eye(n, dtype=bool)
        for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
            reach = reach | ((reach.astype(np.int64) @ reach.astype(np.int64)) > 0)
        closed = [i for i in range(n) if all(reach[j, i] for j in range(n) if reach[i, j])]
        classes, seen = [], set()
        for i in closed:
            if i not in seen:
                members = [j for j in closed if reach[i, j] and reach[j, i]]
                seen.update(members)
                classes.append(members)
        transient = [i for i in range(n) if i not in seen]
        start = np.full(n, 1.0 / n)
        pi = np.zeros(n)
        for members in classes:
            m = len(members)
            sub = P[np.ix_(members, members)]
            A = np.vstack([(sub - np.eye(m)).T, np.ones((1, m))])
            rhs = np.zeros(m + 1)
            rhs[-1] = 1.0
            local = np.linalg.lstsq(A, rhs, rcond=None)[0]
            mass = start[members].sum()
            if transient:
                fundamental = np.eye(len(transient)) - P[np.ix_(transient, transient)]
                into = P[np.ix_(transient, members)].sum(axis=1)
                mass += float(start[transient] @ np.linalg.solve(fundamental, into))
            pi[members] += mass * local
        pi[np.abs(pi) < 1e-15] = 0.0
        return pi

    def solve_all(states: pd.Series, starts: pd.Series, ends: pd.Series, chances: pd.Series) -> pd.Series:
        return pd.Series([solve(*chain) for chain in zip(states, starts, ends, chances)], dtype=object)

    return F.pandas_udf(solve_all, "array<double>")
