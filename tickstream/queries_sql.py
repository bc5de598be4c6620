"""Reference SQL (DuckDB dialect) for the queries in ``tickstream.queries``.

Each constant states, over the stored tables registered as views under their names,
the rows its query must return; the tests run both and compare them. Window placement
is written out arithmetically: with times, windows and slides in microseconds, a time t
lies in the window starting at ``(t // slide - i) * slide`` for each i from 0 to
ceil(window / slide) - 1 for which ``t < start + window``.
"""

from __future__ import annotations

_MIN = 60_000_000

# Ticks with the message defaults applied.
_TICKS = """t AS (
  SELECT symbol, ts, arrival_ts, coalesce("count", 1) AS c,
         coalesce(total, 0.0) AS total, coalesce("open", 0.0) AS "open",
         coalesce(high, 0.0) AS high, coalesce(low, 0.0) AS low,
         coalesce("close", 0.0) AS "close", abs(coalesce(volume, 0.0)) AS vol
  FROM ticks)"""


def _placed(time_col: str, window_min: int, slide_min: int, name: str = "p") -> str:
    w, s = window_min * _MIN, slide_min * _MIN
    k = -(-w // s)
    return f"""{name} AS (
  SELECT t.*, (epoch_us(t.{time_col}) // {s} - i) * {s} AS ws, {w} AS wlen
  FROM t, range({k}) r(i)
  WHERE t.{time_col} IS NOT NULL
    AND epoch_us(t.{time_col}) < (epoch_us(t.{time_col}) // {s} - i) * {s} + {w})"""


def _totals(time_col: str, window_min: int, slide_min: int) -> str:
    return f"""WITH {_TICKS}, {_placed(time_col, window_min, slide_min)}
SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + wlen) / 1000000) AS window_end,
       symbol, sum(c)::BIGINT AS n, sum(total) AS sum_total, sum("open") AS sum_open,
       sum(high) AS sum_high, sum(low) AS sum_low, sum("close") AS sum_close, sum(vol) AS sum_volume
FROM p GROUP BY ws, wlen, symbol"""


def _means(time_col: str, window_min: int, slide_min: int) -> str:
    return f"""SELECT window_start, window_end, symbol, n,
       CASE WHEN n <> 0 THEN sum_open / n END AS avg_open,
       CASE WHEN n <> 0 THEN sum_high / n END AS avg_high,
       CASE WHEN n <> 0 THEN sum_low / n END AS avg_low,
       CASE WHEN n <> 0 THEN sum_close / n END AS avg_close
FROM ({_totals(time_col, window_min, slide_min)})"""


def _profit(time_col: str) -> str:
    return f"""SELECT window_start, window_end, symbol, avg_close - avg_open AS profit,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY avg_close - avg_open DESC NULLS LAST, symbol ASC NULLS LAST)::BIGINT AS "rank"
FROM ({_means(time_col, 10, 5)})"""


def _volume(time_col: str) -> str:
    return f"""SELECT window_start, window_end, symbol, sum_volume AS total_volume,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY sum_volume DESC NULLS LAST, symbol ASC NULLS LAST)::BIGINT AS "rank"
FROM ({_totals(time_col, 5, 5)})"""


TICK_TOTALS = f"""WITH {_TICKS}
SELECT symbol, sum(c)::BIGINT AS n, sum(total) AS sum_total, sum("open") AS sum_open,
       sum(high) AS sum_high, sum(low) AS sum_low, sum("close") AS sum_close, sum(vol) AS sum_volume
FROM t GROUP BY symbol"""

SLIDING_TOTALS = _totals("ts", 10, 5)
TUMBLING_TOTALS = _totals("ts", 5, 5)
ARRIVAL_TOTALS = _totals("arrival_ts", 10, 5)
OHLC_MEANS = _means("ts", 10, 5)

SMA = f"""SELECT window_start, window_end, symbol, avg_close AS sma_close FROM ({OHLC_MEANS})"""

GAPPED_WINDOWS = f"""SELECT window_start, window_end, symbol, n, avg_close AS sma_close
FROM ({_means("ts", 5, 10)})"""

PROFIT_RANKING = _profit("ts")
ARRIVAL_PROFIT_RANKING = _profit("arrival_ts")
VOLUME_RANKING = _volume("ts")
ARRIVAL_VOLUME_RANKING = _volume("arrival_ts")

TOP_PROFIT = f"""SELECT window_start, window_end, symbol, profit FROM ({PROFIT_RANKING}) WHERE "rank" = 1"""
TOP_VOLUME = f"""SELECT window_start, window_end, symbol, total_volume FROM ({VOLUME_RANKING}) WHERE "rank" = 1"""

MULTI_HORIZON_SMA = " UNION ALL ".join(
    f"""SELECT {w}::INTEGER AS window_minutes, window_start, window_end, symbol, n, avg_close AS sma_close
FROM ({_means("ts", w, s)})"""
    for w, s in ((10, 5), (60, 30), (360, 180))
)

NORMALIZE_TICKS = """SELECT symbol, ts, coalesce("count", 1)::INTEGER AS "count",
       coalesce(total, 0.0) AS total, coalesce("open", 0.0) AS "open", coalesce(high, 0.0) AS high,
       coalesce(low, 0.0) AS low, coalesce("close", 0.0) AS "close",
       abs(coalesce(volume, 0.0)) AS volume, arrival_ts
FROM ticks"""

VOLUME_SHARE = f"""SELECT window_start, window_end, symbol, total_volume,
       CASE WHEN sum(total_volume) OVER (PARTITION BY window_start) <> 0
            THEN total_volume / sum(total_volume) OVER (PARTITION BY window_start) END AS share
FROM ({VOLUME_RANKING})"""

WINDOW_MARKET_SUMMARY = f"""WITH s AS ({SLIDING_TOTALS}), r AS ({PROFIT_RANKING})
SELECT s.window_start, s.window_end, count(*)::BIGINT AS symbols, sum(s.n)::BIGINT AS n,
       sum(s.sum_volume) AS total_volume,
       (SELECT r.symbol FROM r WHERE r.window_start = s.window_start AND r."rank" = 1) AS top_symbol
FROM s GROUP BY s.window_start, s.window_end"""

DAILY_LEADERS = f"""WITH {_TICKS},
d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, symbol, sum(c) AS n,
             sum("open") AS so, sum("close") AS sc, sum(vol) AS volume
      FROM t WHERE ts IS NOT NULL GROUP BY 1, 2),
m AS (SELECT day, symbol, CASE WHEN n <> 0 THEN sc / n END - CASE WHEN n <> 0 THEN so / n END AS profit, volume FROM d),
u AS (SELECT day, 'profit' AS metric, symbol, profit AS value FROM m
      UNION ALL SELECT day, 'volume', symbol, volume FROM m),
k AS (SELECT *, row_number() OVER (PARTITION BY day, metric
                                   ORDER BY value DESC NULLS LAST, symbol ASC NULLS LAST)::BIGINT AS "rank" FROM u)
SELECT day, metric, "rank", symbol, value FROM k WHERE "rank" <= 5"""

APPROX_VOLUME_LEADERS = f"""WITH {_TICKS}, v AS (SELECT symbol, sum(vol) AS total_volume FROM t GROUP BY symbol)
SELECT row_number() OVER (ORDER BY total_volume DESC NULLS LAST, symbol ASC NULLS LAST)::BIGINT AS "rank",
       symbol, total_volume
FROM v ORDER BY total_volume DESC NULLS LAST, symbol ASC NULLS LAST LIMIT 20"""

PROFIT_VOLUME_BOARD = f"""WITH p AS ({PROFIT_RANKING}), v AS ({VOLUME_RANKING})
SELECT coalesce(p.window_end, v.window_end) AS window_end, coalesce(p.symbol, v.symbol) AS symbol,
       p.profit, p."rank" AS profit_rank, v.total_volume, v."rank" AS volume_rank
FROM p FULL OUTER JOIN v ON p.window_end = v.window_end AND p.symbol IS NOT DISTINCT FROM v.symbol"""

TOP_PICK_COUNTS = f"""WITH a AS (SELECT symbol, 1 AS p, 0 AS v FROM ({TOP_PROFIT})
                   UNION ALL SELECT symbol, 0, 1 FROM ({TOP_VOLUME}))
SELECT symbol, sum(p)::BIGINT AS profit_tops, sum(v)::BIGINT AS volume_tops FROM a GROUP BY symbol"""

RANK_MOVEMENT = f"""WITH r AS ({PROFIT_RANKING})
SELECT a.window_start, a.window_end, a.symbol, b."rank" AS prev_rank, a."rank",
       (b."rank" - a."rank")::BIGINT AS change
FROM r a JOIN r b ON b.window_start = a.window_start - INTERVAL 5 MINUTE
                 AND a.symbol IS NOT DISTINCT FROM b.symbol"""

# Close sums are exact decimals here, so equal tick sets give equal means and d is
# exactly 0 whatever order the engine adds them in.
SMA_CROSSOVER = f"""WITH {_TICKS}, {_placed("ts", 10, 5, "ps")}, {_placed("ts", 60, 5, "pl")},
s AS (SELECT ws + wlen AS e, symbol,
             CASE WHEN sum(c) <> 0 THEN sum("close"::DECIMAL(38, 12))::DOUBLE / sum(c) END AS m
      FROM ps GROUP BY 1, 2),
l AS (SELECT ws + wlen AS e, symbol,
             CASE WHEN sum(c) <> 0 THEN sum("close"::DECIMAL(38, 12))::DOUBLE / sum(c) END AS m
      FROM pl GROUP BY 1, 2),
d AS (SELECT s.e, s.symbol, s.m AS short_sma, l.m AS long_sma, s.m - l.m AS d
      FROM s JOIN l ON s.e = l.e AND s.symbol IS NOT DISTINCT FROM l.symbol
      WHERE s.m IS NOT NULL AND l.m IS NOT NULL)
SELECT cur.symbol, to_timestamp(cur.e / 1000000) AS window_end,
       CASE WHEN prev.d <= 0 AND cur.d > 0 THEN 'up' ELSE 'down' END AS direction,
       cur.short_sma, cur.long_sma
FROM d cur JOIN d prev ON prev.e = cur.e - {5 * _MIN} AND prev.symbol IS NOT DISTINCT FROM cur.symbol
WHERE (prev.d <= 0 AND cur.d > 0) OR (prev.d >= 0 AND cur.d < 0)"""

QUERY_PROGRESS = """WITH o AS (SELECT DISTINCT * FROM partition_offsets),
b AS (SELECT query_name, batch_id, bool_or(committed_at IS NOT NULL) AS done, max(committed_at) AS last_at
      FROM o GROUP BY 1, 2)
SELECT query_name, count(*) FILTER (WHERE done)::BIGINT AS committed_batches,
       max(batch_id) FILTER (WHERE done) AS last_committed_batch,
       max(last_at) FILTER (WHERE done) AS last_committed_at,
       max(batch_id) FILTER (WHERE NOT done) AS pending_batch
FROM b GROUP BY query_name"""

_RECORDS = """r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tick_messages
      WHERE topic IN ('px.bars.live', 'px.bars.replay'))"""

CONSUMER_LAG = f"""WITH {_RECORDS},
parts AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM r GROUP BY 1, 2),
q AS (SELECT DISTINCT query_name FROM partition_offsets),
c AS (SELECT query_name, topic, "partition", max(end_offset) FILTER (WHERE committed_at IS NOT NULL) AS committed_offset
      FROM partition_offsets GROUP BY 1, 2, 3),
g AS (SELECT q.query_name, parts.topic, parts."partition", c.committed_offset, parts.log_end_offset
      FROM q CROSS JOIN parts LEFT JOIN c ON c.query_name = q.query_name AND c.topic = parts.topic
                                         AND c."partition" = parts."partition")
SELECT g.query_name, g.topic, g."partition", g.committed_offset, g.log_end_offset,
       (SELECT count(*) FROM r WHERE r.topic = g.topic AND r."partition" = g."partition"
          AND (g.committed_offset IS NULL OR r."offset" >= g.committed_offset))::BIGINT AS lag
FROM g"""

RESTART_RESUME = f"""WITH {_RECORDS},
c AS (SELECT topic, "partition", max(end_offset) FILTER (WHERE committed_at IS NOT NULL) AS resume
      FROM partition_offsets WHERE query_name = 'sma' GROUP BY 1, 2)
SELECT r.topic, r."partition", r."offset", r."timestamp" AS arrival_ts
FROM r LEFT JOIN c ON c.topic = r.topic AND c."partition" = r."partition"
WHERE c.resume IS NULL OR r."offset" >= c.resume"""

READ_SNAPSHOTS = """SELECT program, folder, line_no, TRY_CAST(folder AS BIGINT) AS folder_ms,
       regexp_extract(line, '^[^(]*\\(([\\s\\S]*),[^,]*$', 1) AS symbol,
       TRY_CAST(NULLIF(regexp_extract(line, ',([^,]*)\\)\\s*$', 1), '') AS DOUBLE) AS value
FROM snapshot_lines"""

# Symbol and value of a result line: text between the first '(' and the last comma, and
# the text after that comma up to the final ')' read as a double.
_LINE_SYMBOL = "regexp_extract(line, '^[^(]*\\(([\\s\\S]*),[^,]*$', 1)"
_LINE_VALUE = "TRY_CAST(NULLIF(regexp_extract(line, ',([^,]*)\\)\\s*$', 1), '') AS DOUBLE)"


def _written(sql: str, metric: str, ranked: bool) -> str:
    order = '"rank"' if ranked else "symbol ASC NULLS LAST"
    return f"""SELECT epoch_ms(window_end)::VARCHAR AS folder,
       row_number() OVER (PARTITION BY window_end ORDER BY {order})::INTEGER AS line_no,
       coalesce(symbol, 'null') AS symbol, {metric} AS value
FROM ({sql})"""


WRITE_SNAPSHOTS = _written(SMA, "sma_close", False)

BACKFILL_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT '{program}' AS program, * FROM ({_written(sql, metric, ranked)})"
    for program, sql, metric, ranked in (
        ("sma", SMA, "sma_close", False),
        ("profit", PROFIT_RANKING, "profit", True),
        ("volume", VOLUME_RANKING, "total_volume", True),
    )
)

MERGE_SNAPSHOTS = f"""WITH fresh AS (SELECT *, true AS replaced FROM ({_written(PROFIT_RANKING, "profit", True)}))
SELECT * FROM fresh
UNION ALL
SELECT folder, line_no, {_LINE_SYMBOL} AS symbol, {_LINE_VALUE} AS value, false AS replaced
FROM snapshot_lines WHERE program = 'profit' AND folder NOT IN (SELECT folder FROM fresh)"""

SNAPSHOT_DRIFT = f"""WITH s AS ({SMA}),
st AS (SELECT folder, line_no, {_LINE_SYMBOL} AS symbol, {_LINE_VALUE} AS stored
       FROM snapshot_lines WHERE program = 'sma')
SELECT st.folder, st.line_no, st.symbol, st.stored, s.sma_close AS recomputed, st.stored - s.sma_close AS diff
FROM st JOIN s ON TRY_CAST(st.folder AS BIGINT) = epoch_ms(s.window_end)
 AND (CASE WHEN st.symbol = 'null' THEN NULL ELSE st.symbol END) IS NOT DISTINCT FROM s.symbol"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "tick_totals": TICK_TOTALS,
    "sliding_totals": SLIDING_TOTALS,
    "tumbling_totals": TUMBLING_TOTALS,
    "arrival_totals": ARRIVAL_TOTALS,
    "ohlc_means": OHLC_MEANS,
    "sma": SMA,
    "gapped_windows": GAPPED_WINDOWS,
    "profit_ranking": PROFIT_RANKING,
    "arrival_profit_ranking": ARRIVAL_PROFIT_RANKING,
    "volume_ranking": VOLUME_RANKING,
    "arrival_volume_ranking": ARRIVAL_VOLUME_RANKING,
    "top_profit": TOP_PROFIT,
    "top_volume": TOP_VOLUME,
    "multi_horizon_sma": MULTI_HORIZON_SMA,
    "normalize_ticks": NORMALIZE_TICKS,
    "volume_share": VOLUME_SHARE,
    "window_market_summary": WINDOW_MARKET_SUMMARY,
    "daily_leaders": DAILY_LEADERS,
    "approx_volume_leaders": APPROX_VOLUME_LEADERS,
    "profit_volume_board": PROFIT_VOLUME_BOARD,
    "top_pick_counts": TOP_PICK_COUNTS,
    "rank_movement": RANK_MOVEMENT,
    "sma_crossover": SMA_CROSSOVER,
    "query_progress": QUERY_PROGRESS,
    "consumer_lag": CONSUMER_LAG,
    "restart_resume": RESTART_RESUME,
    "read_snapshots": READ_SNAPSHOTS,
    "write_snapshots": WRITE_SNAPSHOTS,
    "backfill_snapshots": BACKFILL_SNAPSHOTS,
    "merge_snapshots": MERGE_SNAPSHOTS,
    "snapshot_drift": SNAPSHOT_DRIFT,
}
