"""Jobs that price positions and roll them up per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinfold.functions.timeutil import month_start
from coinfold.jobs.common import LAST_CLOSED_MONTH, PAST_CUTOFF, SPINE_DAYS, SPINE_END, TODAY, run_store
from coinfold.jobs.holdings import DAILY_POSITIONS_SQL, LEDGER_LEGS_SQL
from coinfold.operators import holdings, pricing
from coinfold.plans import valuation as plan
from coinfold.plans.statements import close_months, statement_table
from coinfold.schemas import AMOUNT
from coinfold.sources.tables import read_ledger, read_market_snapshot, read_price_history, read_user_coins

# One live price per snapshot symbol: lowest rank (NULL last), then smallest id.
LIVE_PRICES_SQL = """
SELECT symbol, id, market_cap_rank, current_price AS price FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol ORDER BY market_cap_rank ASC NULLS LAST, id ASC) AS rn
    FROM market_snapshot WHERE symbol IS NOT NULL)
WHERE rn = 1
"""

PRICE_TABLE_SQL = f"""
SELECT symbol, date, price FROM price_history WHERE date <> DATE '2025-01-01'
UNION ALL
SELECT symbol, DATE '2025-01-01' AS date, price FROM ({LIVE_PRICES_SQL})
"""

# Priced positions for every spine day.
PORTFOLIO_ROWS_SQL = f"""
{DAILY_POSITIONS_SQL},
prices AS ({PRICE_TABLE_SQL}),
valued AS (
    SELECT p.date, p.coin, p.quantity, p.cost_basis, pr.price,
           coalesce(pr.price * CAST(p.quantity AS DOUBLE), 0) AS value
    FROM positions p LEFT JOIN prices pr ON pr.symbol = lower(p.coin) AND pr.date = p.date
),
portfolio AS (
    SELECT date, coin, quantity, value, cost_basis FROM valued WHERE value > 0
)"""

PORTFOLIO_HISTORY_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, coin, quantity, value, cost_basis FROM portfolio
"""

DAILY_VALUE_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, sum(value) AS value FROM portfolio GROUP BY date
"""

DAILY_COST_BASIS_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, CAST(sum(cost_basis) AS DECIMAL(38,18)) AS cost_basis FROM portfolio GROUP BY date
"""

VALUATION_REFRESH_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, sum(value) AS value, CAST(sum(cost_basis) AS DECIMAL(38,18)) AS cost_basis
FROM portfolio GROUP BY date
"""

UNPRICED_POSITIONS_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, coin, quantity, cost_basis,
       CASE WHEN price IS NULL THEN 'no_price' ELSE 'not_positive' END AS reason
FROM valued WHERE NOT (value > 0)
"""

ALLOCATION_WEIGHTS_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, coin, value, value / sum(value) OVER (PARTITION BY date) AS weight FROM portfolio
"""

UNREALIZED_PNL_HISTORY_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL}
SELECT date, sum(value) AS value, CAST(sum(cost_basis) AS DECIMAL(38,18)) AS cost_basis,
       sum(value) - CAST(CAST(sum(cost_basis) AS DECIMAL(38,18)) AS DOUBLE) AS unrealized
FROM portfolio GROUP BY date
"""

VALUE_CHANGE_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL},
totals AS (SELECT date, sum(value) AS value FROM portfolio GROUP BY date)
SELECT date, value, lag(value) OVER (ORDER BY date) AS previous_value,
       value - lag(value) OVER (ORDER BY date) AS change
FROM totals
"""

DRAWDOWN_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL},
totals AS (SELECT date, sum(value) AS value FROM portfolio GROUP BY date),
peaks AS (SELECT date, value, max(value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
          FROM totals)
SELECT date, value, peak, value / peak - 1 AS drawdown FROM peaks
"""

MONTHLY_PORTFOLIO_VALUE_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL},
totals AS (SELECT date, sum(value) AS value, CAST(sum(cost_basis) AS DECIMAL(38,18)) AS cost_basis
           FROM portfolio GROUP BY date),
ranked AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date DESC) AS rn FROM totals)
SELECT month, date, value, cost_basis FROM ranked WHERE rn = 1
"""

PORTFOLIO_CONCENTRATION_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL},
ranked AS (
    SELECT *, sum(value) OVER (PARTITION BY date) AS total,
           row_number() OVER (PARTITION BY date ORDER BY value DESC, coin ASC) AS rn
    FROM portfolio)
SELECT date, count(*) AS positions,
       max(CASE WHEN rn = 1 THEN coin END) AS top_coin,
       max(CASE WHEN rn = 1 THEN value / total END) AS top_share,
       sum((value / total) * (value / total)) AS hhi
FROM ranked GROUP BY date
"""

MONTHLY_STATEMENTS_SQL = """
WITH legs AS (
    SELECT received_currency AS coin, date_trunc('month', date) AS month, coalesce(received_quantity, 0) AS r, 0 AS s,
           coalesce(received_cost_basis, 0) AS b, coalesce(received_cost_basis, 0) AS invested
    FROM ledger WHERE received_currency IS NOT NULL AND date < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT sent_currency, date_trunc('month', date), 0, coalesce(sent_quantity, 0), -coalesce(sent_cost_basis, 0),
           -(coalesce(sent_cost_basis, 0) + coalesce(realized_return, 0))
    FROM ledger WHERE sent_currency IS NOT NULL AND date < TIMESTAMP '2025-01-01'
),
flows AS (SELECT coin, CAST(month AS DATE) AS month, sum(r) AS r, sum(s) AS s, sum(b) AS b, sum(invested) AS invested FROM legs GROUP BY 1, 2),
months AS (
    SELECT coin, CAST(unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM flows GROUP BY coin
),
balances AS (
    SELECT m.coin, m.month, coalesce(f.r, 0) AS r, coalesce(f.s, 0) AS s, coalesce(f.invested, 0) AS invested,
           CAST(sum(coalesce(f.r, 0) - coalesce(f.s, 0)) OVER w AS DECIMAL(38,18)) AS closing,
           CAST(sum(coalesce(f.b, 0)) OVER w AS DECIMAL(38,18)) AS basis
    FROM months m LEFT JOIN flows f ON f.coin = m.coin AND f.month = m.month
    WINDOW w AS (PARTITION BY m.coin ORDER BY m.month)
),
valued AS (
    SELECT b.*, CAST(b.closing AS DOUBLE) * h.price AS value, row_number() OVER (PARTITION BY b.coin ORDER BY b.month) AS place
    FROM balances b LEFT JOIN price_history h ON h.symbol = lower(b.coin) AND h.date = last_day(b.month)
)
SELECT coin, month, CAST(closing - r + s AS DECIMAL(38,18)) AS opening_quantity, CAST(r AS DECIMAL(38,18)) AS received_quantity,
       CAST(s AS DECIMAL(38,18)) AS sent_quantity, closing AS closing_quantity, basis AS closing_cost_basis, value AS closing_value,
       value - CASE WHEN place = 1 THEN 0 ELSE lag(value) OVER (PARTITION BY coin ORDER BY month) END - CAST(invested AS DOUBLE) AS gain
FROM valued
"""

# Positions at today's cutoff, priced only from the snapshot.
TODAY_ROWS_SQL = f"""
{LEDGER_LEGS_SQL},
positions AS (
    SELECT coin, CAST(sum(q) AS DECIMAL(38,18)) AS quantity, CAST(sum(b) AS DECIMAL(38,18)) AS cost_basis
    FROM legs WHERE date <= TIMESTAMP '2025-01-01 12:00:00'
    GROUP BY coin HAVING sum(q) > 0 AND sum(b) > 1
),
live AS ({LIVE_PRICES_SQL}),
today AS (
    SELECT p.coin, p.quantity, coalesce(l.price * CAST(p.quantity AS DOUBLE), 0) AS value, p.cost_basis
    FROM positions p LEFT JOIN live l ON l.symbol = lower(p.coin)
)"""

PORTFOLIO_TODAY_SQL = f"""
WITH {TODAY_ROWS_SQL}
SELECT coin, quantity, value, cost_basis FROM today WHERE value > 0
"""

TOP_HOLDINGS_TODAY_SQL = f"""
WITH {TODAY_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY value DESC, coin ASC) AS INTEGER) AS rank,
       coin, quantity, value, cost_basis
FROM today WHERE value > 0
ORDER BY value DESC, coin ASC LIMIT 10
"""

HOLDINGS_BY_COIN_ID_SQL = f"""
WITH {TODAY_ROWS_SQL}
SELECT u.id, count(*) AS spellings, CAST(sum(t.quantity) AS DECIMAL(38,18)) AS quantity,
       sum(t.value) AS value, CAST(sum(t.cost_basis) AS DECIMAL(38,18)) AS cost_basis
FROM today t LEFT JOIN user_coins u ON u.symbol = lower(t.coin)
WHERE t.value > 0
GROUP BY u.id
"""

PORTFOLIO_ON_DATE_SQL = f"""
WITH {LEDGER_LEGS_SQL},
positions AS (
    SELECT coin, CAST(sum(q) AS DECIMAL(38,18)) AS quantity, CAST(sum(b) AS DECIMAL(38,18)) AS cost_basis
    FROM legs WHERE date <= TIMESTAMP '2024-06-30 12:00:00'
    GROUP BY coin HAVING sum(q) > 0 AND sum(b) > 1
),
valued AS (
    SELECT p.coin, p.quantity, coalesce(h.price * CAST(p.quantity AS DOUBLE), 0) AS value, p.cost_basis
    FROM positions p LEFT JOIN price_history h ON h.symbol = lower(p.coin) AND h.date = DATE '2024-06-30'
)
SELECT coin, quantity, value, cost_basis FROM valued WHERE value > 0
"""


def _inputs(spark: SparkSession, base_dir: str):
    return (
        read_ledger(spark, base_dir),
        read_price_history(spark, base_dir),
        read_market_snapshot(spark, base_dir),
    )


def priced_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced positions for every spine day, as a lazy plan (nothing is written)."""
    ledger, history, snapshot = _inputs(spark, base_dir)
    return plan.portfolio_history(ledger, history, snapshot, SPINE_END, SPINE_DAYS, TODAY)


def _positions_at(spark: SparkSession, base_dir: str, cutoff) -> DataFrame:
    ledger, history, snapshot = _inputs(spark, base_dir)
    day = cutoff.date()
    positions = holdings.holdings_as_of(ledger, cutoff).withColumn("date", F.lit(day))
    prices = pricing.price_table(history.where(F.col("date") == F.lit(day)), snapshot, TODAY).where(
        F.col("date") == F.lit(day)
    )
    return pricing.priced_positions(positions, prices).select("coin", "quantity", "value", "cost_basis")


def live_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One live USD price per snapshot symbol."""
    return pricing.live_prices(read_market_snapshot(spark, base_dir))


def price_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history for past days plus the live price dated today."""
    return pricing.price_table(read_price_history(spark, base_dir), read_market_snapshot(spark, base_dir), TODAY)


def portfolio_on_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions at the mid-year cutoff, priced from that day's stored history."""
    return _positions_at(spark, base_dir, PAST_CUTOFF)


def portfolio_today(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions at today's cutoff, priced from the live snapshot."""
    return _positions_at(spark, base_dir, SPINE_END)


def top_holdings_today(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest priced positions today by value."""
    top = portfolio_today(spark, base_dir).orderBy(F.desc("value"), F.asc("coin")).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("value"), F.asc("coin"))).alias("rank"),
        "coin",
        "quantity",
        "value",
        "cost_basis",
    )


def holdings_by_coin_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's priced positions merged across ticker spellings by mapped coin id."""
    today = portfolio_today(spark, base_dir)
    mappings = read_user_coins(spark, base_dir).select(F.col("symbol").alias("_symbol"), "id")
    return (
        today.join(mappings, F.lower(today["coin"]) == mappings["_symbol"], "left")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("quantity").cast(AMOUNT).alias("quantity"),
            F.sum("value").alias("value"),
            F.sum("cost_basis").cast(AMOUNT).alias("cost_basis"),
        )
    )


def portfolio_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced positions for every spine day; replaces the stored positions table."""
    ledger, history, snapshot = _inputs(spark, base_dir)
    store = run_store(spark, base_dir, "portfolio_history")
    return plan.write_positions(store, plan.portfolio_history(ledger, history, snapshot, SPINE_END, SPINE_DAYS, TODAY))


def daily_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total value per spine day, upserted into the stored value table."""
    store = run_store(spark, base_dir, "daily_value")
    return plan.upsert_value(store, priced_portfolio(spark, base_dir))


def daily_cost_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cost basis per spine day over priced positions, upserted by date."""
    store = run_store(spark, base_dir, "daily_cost_basis")
    return plan.upsert_cost_basis(store, priced_portfolio(spark, base_dir))


def valuation_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valuation job: positions replaced, both totals upserted, totals returned."""
    ledger, history, snapshot = _inputs(spark, base_dir)
    store = run_store(spark, base_dir, "valuation_refresh")
    return plan.valuation_refresh(store, ledger, history, snapshot, SPINE_END, SPINE_DAYS, TODAY)


def unpriced_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open spine positions the valuation drops for lack of a positive price."""
    ledger, history, snapshot = _inputs(spark, base_dir)
    positions = holdings.daily_holdings(ledger, SPINE_END, SPINE_DAYS)
    first_day = (SPINE_END - dt.timedelta(days=SPINE_DAYS - 1)).date()
    in_spine = history.where((F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(SPINE_END.date())))
    return pricing.unpriced_positions(positions, pricing.price_table(in_spine, snapshot, TODAY))


def _totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.daily_totals(priced_portfolio(spark, base_dir))


def allocation_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced position's share of that day's total value."""
    portfolio = priced_portfolio(spark, base_dir)
    # A day holds at most one row per coin, so a window per day stays small,
    # and the positions are computed once rather than once more for totals.
    day_total = F.sum("value").over(Window.partitionBy("date"))
    return portfolio.select("date", "coin", "value", (F.col("value") / day_total).alias("weight"))


def unrealized_pnl_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per spine day: total value, total cost basis and their difference."""
    return _totals(spark, base_dir).select(
        "date", "value", "cost_basis", (F.col("value") - F.col("cost_basis").cast("double")).alias("unrealized")
    )


def value_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of total value across days that have a total."""
    # At most one row per spine day, so an unpartitioned window is bounded.
    by_date = Window.orderBy("date")
    totals = _totals(spark, base_dir)
    return totals.select(
        "date",
        "value",
        F.lag("value").over(by_date).alias("previous_value"),
        (F.col("value") - F.lag("value").over(by_date)).alias("change"),
    )


def drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running peak of total value and the drawdown from it."""
    by_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = _totals(spark, base_dir).withColumn("peak", F.max("value").over(by_date))
    return totals.select("date", "value", "peak", (F.col("value") / F.col("peak") - 1).alias("drawdown"))


def monthly_portfolio_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value and cost basis on the last day of each month that has totals."""
    totals = _totals(spark, base_dir)
    return (
        totals.groupBy(month_start(F.col("date")).alias("month"))
        .agg(F.max_by(F.struct("date", "value", "cost_basis"), F.col("date")).alias("last"))
        .select("month", "last.date", "last.value", "last.cost_basis")
    )


def portfolio_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per spine day: position count, largest holding, its share and the HHI."""
    portfolio = priced_portfolio(spark, base_dir)
    per_day = portfolio.groupBy("date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("sum_sq"),
        F.min_by(F.struct("coin", "value"), F.struct((-F.col("value")).alias("v"), F.col("coin"))).alias("top"),
    )
    return per_day.select(
        "date",
        "positions",
        F.col("top.coin").alias("top_coin"),
        (F.col("top.value") / F.col("total")).alias("top_share"),
        (F.col("sum_sq") / (F.col("total") * F.col("total"))).alias("hhi"),
    )


def approx_position_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of priced position values over the spine."""
    levels = [0.5, 0.9, 0.99]
    summary = priced_portfolio(spark, base_dir).agg(
        F.percentile_approx("value", levels, 10000).alias("values"),
        F.count(F.lit(1)).alias("positions"),
    )
    return summary.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("quantile"), F.col("values").alias("value"))
        ),
        "positions",
    )


def monthly_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account statement per coin and closed month, carried on from the stored ones."""
    store = run_store(spark, base_dir, "monthly_statements")
    close_months(store, read_ledger(spark, base_dir), read_price_history(spark, base_dir), LAST_CLOSED_MONTH)
    rows = statement_table(store).read()
    return rows.select("coin", "month", *[c for c in rows.columns if c not in ("coin", "month")])
