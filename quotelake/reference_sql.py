"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement reads the input tables registered as views under their own
names. The statements are written independently of the Spark code, from
the definitions of the queries, and the tests compare the two. Decimal
band limits are tested by cross-multiplying, because DuckDB divides
decimals in double precision.
"""

from __future__ import annotations

# Text bars: one row per element of data.tradesTable.rows of every valid body.
FLATTENED_BARS_CTE = r"""
valid_bodies as (
    select response_id, body::JSON as j from quote_responses where json_valid(body)
),
bar_arrays as (
    select response_id, j->>'$.data.symbol' as symbol,
           cast(j->'$.data.tradesTable.rows' as JSON[]) as elements
    from valid_bodies
    where json_type(j->'$.data.tradesTable.rows') = 'ARRAY'
),
bar_elements as (
    select response_id, symbol, u.e, cast(u.pos - 1 as integer) as position
    from bar_arrays, unnest(elements) with ordinality as u(e, pos)
),
text_bars as (
    select response_id, position, symbol,
           case
             when regexp_full_match(e->>'date', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               then try_strptime(e->>'date', '%m/%d/%Y')
             when regexp_full_match(e->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               then try_strptime(e->>'date', '%Y-%m-%d')
           end as date,
           e->>'open' as open, e->>'high' as high, e->>'low' as low,
           e->>'close' as close, e->>'volume' as volume
    from bar_elements
)"""

# Typed bars: prices to decimal(13,4), volume to bigint ('N/A' is 0).
CLEANSED_BARS_CTE = FLATTENED_BARS_CTE + r""",
typed_bars as (
    select response_id, position, symbol, date,
           case when regexp_full_match(replace(replace(open, '$', ''), ',', ''), '[+-]?[0-9]{1,9}([.][0-9]+)?')
                then cast(replace(replace(open, '$', ''), ',', '') as decimal(13,4)) end as open,
           case when regexp_full_match(replace(replace(high, '$', ''), ',', ''), '[+-]?[0-9]{1,9}([.][0-9]+)?')
                then cast(replace(replace(high, '$', ''), ',', '') as decimal(13,4)) end as high,
           case when regexp_full_match(replace(replace(low, '$', ''), ',', ''), '[+-]?[0-9]{1,9}([.][0-9]+)?')
                then cast(replace(replace(low, '$', ''), ',', '') as decimal(13,4)) end as low,
           case when regexp_full_match(replace(replace(close, '$', ''), ',', ''), '[+-]?[0-9]{1,9}([.][0-9]+)?')
                then cast(replace(replace(close, '$', ''), ',', '') as decimal(13,4)) end as close,
           case when volume = 'N/A' then 0
                when regexp_full_match(replace(volume, ',', ''), '[0-9]+')
                then try_cast(replace(volume, ',', '') as bigint) end as volume
    from text_bars
)"""

# The bars: latest response per (symbol, date), then the lowest position.
LATEST_BARS_CTE = CLEANSED_BARS_CTE + r""",
bars as (
    select symbol, date, open, high, low, close, volume from (
        select *, row_number() over (partition by symbol, date
                                     order by response_id desc, position) as rn
        from typed_bars where symbol is not null and date is not null)
    where rn = 1
),
measured as (
    select *,
           cast((open + high + low + close) * 0.25 as decimal(17,6)) as olhc4,
           cast(open - close as decimal(14,4)) as oc_delta,
           cast(high - low as decimal(14,4)) as hl_delta
    from bars
),
indexed as (
    select *,
           case when olhc4 <> 0 then cast(oc_delta as double) / cast(olhc4 as double) end as relative_oc,
           case when olhc4 <> 0 then cast(hl_delta as double) / cast(olhc4 as double) end as relative_hl,
           row_number() over (partition by symbol order by date) as x,
           -- relative move band, compared exactly by cross-multiplying with the sign of olhc4
           case
             when olhc4 is null or olhc4 = 0 or oc_delta is null then 'level'
             when oc_delta * sign(olhc4) > 0.01 * abs(olhc4) then 'up_g_0.01'
             when oc_delta * sign(olhc4) > 0.005 * abs(olhc4) then 'up_b_0.01_0.005'
             when oc_delta * sign(olhc4) > 0.0025 * abs(olhc4) then 'up_b_0.005_0.0025'
             when oc_delta * sign(olhc4) < -0.01 * abs(olhc4) then 'down_g_0.01'
             when oc_delta * sign(olhc4) < -0.005 * abs(olhc4) then 'down_b_0.01_0.005'
             when oc_delta * sign(olhc4) < -0.0025 * abs(olhc4) then 'down_b_0.005_0.0025'
             else 'level'
           end as relative_move_state
    from measured
),
features as (
    select *,
           avg(volume) over w14 as ma_vol_14,
           avg(cast(olhc4 as double)) over w14 as ma_olhc_14,
           case when count(olhc4) over w14 >= 2 then regr_slope(cast(olhc4 as double), x) over w14 end
               as slope_olhc_14,
           case when count(olhc4) over w14 >= 2 then regr_intercept(cast(olhc4 as double), x) over w14 end
               as intercept_olhc_14
    from indexed
    window w14 as (partition by symbol order by date rows between 13 preceding and current row)
),
states as (
    select symbol, date,
           case when open > prev_close then 'up' when open < prev_close then 'down' else 'level' end
               as open_gap_state,
           case when olhc4 > prev_olhc4 then 'up' when olhc4 < prev_olhc4 then 'down' else 'level' end
               as typical_price_state,
           relative_move_state
    from (select *,
                 case when row_number() over w = 1 then close else lag(close) over w end as prev_close,
                 case when row_number() over w = 1 then olhc4 else lag(olhc4) over w end as prev_olhc4
          from indexed window w as (partition by symbol order by date))
)"""


def _with(cte: str, body: str) -> str:
    return "with " + cte.strip() + "\n" + body.strip()


def _matrix(state: str) -> str:
    """Transition probabilities of one state column of ``states``."""
    return _with(LATEST_BARS_CTE, f"""
, pairs as (
    select symbol, {state} as event, lead({state}) over (partition by symbol order by date) as next_event
    from states
),
counts as (
    select symbol, event, next_event, count(*) as c from pairs where next_event is not null
    group by all
)
select symbol, event, next_event,
       c / sum(c) over (partition by symbol) as tuple_p,
       c / sum(c) over (partition by symbol, event) as transition_p
from counts
""")


FLATTEN_QUOTES_SQL = _with(FLATTENED_BARS_CTE, """
select response_id, position, symbol, date, open, high, low, close, volume from text_bars
""")

CLEANSE_PRICES_SQL = _with(CLEANSED_BARS_CTE, """
select response_id, position, symbol, date, open, high, low, close from typed_bars
""")

CLEANSE_VOLUME_SQL = _with(CLEANSED_BARS_CTE, "select response_id, position, volume from typed_bars")

LATEST_BARS_SQL = _with(LATEST_BARS_CTE, "select * from bars")

TREND_FEATURES_SQL = _with(LATEST_BARS_CTE, """
select symbol, date, open, high, low, close, volume, olhc4, oc_delta, hl_delta, relative_oc, relative_hl,
       ma_vol_14, ma_olhc_14, x, slope_olhc_14, intercept_olhc_14, atan(slope_olhc_14) as phi_slope_olhc_14
from features
""")

TYPICAL_PRICE_SQL = _with(LATEST_BARS_CTE, "select symbol, date, olhc4 from measured")
PRICE_DELTAS_SQL = _with(LATEST_BARS_CTE, "select symbol, date, oc_delta, hl_delta from measured")
RELATIVE_DELTAS_SQL = _with(LATEST_BARS_CTE, "select symbol, date, relative_oc, relative_hl from indexed")
BAR_INDEX_SQL = _with(LATEST_BARS_CTE, "select symbol, date, x from indexed")
MOVING_AVG_VOLUME_SQL = _with(LATEST_BARS_CTE, "select symbol, date, ma_vol_14 from features")
MOVING_AVG_PRICE_SQL = _with(LATEST_BARS_CTE, "select symbol, date, ma_olhc_14 from features")
ROLLING_SLOPE_SQL = _with(LATEST_BARS_CTE, "select symbol, date, slope_olhc_14 from features")
ROLLING_INTERCEPT_SQL = _with(LATEST_BARS_CTE, "select symbol, date, intercept_olhc_14 from features")
SLOPE_ANGLE_SQL = _with(LATEST_BARS_CTE, "select symbol, date, atan(slope_olhc_14) as phi_slope_olhc_14 "
                                         "from features")

CLASSIFY_STATES_SQL = _with(LATEST_BARS_CTE, """
select symbol, date, open_gap_state, typical_price_state, relative_move_state from states
""")

PREVIOUS_VALUE_SQL = _with(LATEST_BARS_CTE, """
select symbol, date,
       case when row_number() over w = 1 then close else lag(close) over w end as prev_close,
       case when row_number() over w = 1 then olhc4 else lag(olhc4) over w end as prev_olhc4
from measured window w as (partition by symbol order by date)
""")

ADJACENT_STATES_SQL = _with(LATEST_BARS_CTE, """
select symbol, date, relative_move_state as event,
       lag(relative_move_state) over w as prev_event, lead(relative_move_state) over w as next_event
from states window w as (partition by symbol order by date)
""")

TRANSITION_COUNTS_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select symbol, relative_move_state as event,
           lead(relative_move_state) over (partition by symbol order by date) as next_event
    from states
),
counts as (select symbol, event, next_event, count(*) as c from pairs where next_event is not null group by all)
select symbol, event, next_event, c as count_per_event_tuple,
       sum(c) over (partition by symbol, event) as count_per_event,
       sum(c) over (partition by symbol) as count_per_symbol
from counts
""")

OPEN_GAP_MATRIX_SQL = _matrix("open_gap_state")
TYPICAL_PRICE_MATRIX_SQL = _matrix("typical_price_state")
RELATIVE_MOVE_MATRIX_SQL = _matrix("relative_move_state")

VOLUME_CHANGE_MATRIX_SQL = _with(LATEST_BARS_CTE, """
, labelled as (
    select symbol, date,
           case when volume > (case when row_number() over w = 1 then volume else lag(volume) over w end) then 'up'
                when volume < (case when row_number() over w = 1 then volume else lag(volume) over w end) then 'down'
                else 'level' end as event
    from bars window w as (partition by symbol order by date)
),
pairs as (select symbol, event, lead(event) over (partition by symbol order by date) as next_event from labelled),
counts as (select symbol, event, next_event, count(*) as c from pairs where next_event is not null group by all)
select symbol, event, next_event,
       c / sum(c) over (partition by symbol) as tuple_p,
       c / sum(c) over (partition by symbol, event) as transition_p
from counts
""")

POOLED_MATRIX_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select relative_move_state as event,
           lead(relative_move_state) over (partition by symbol order by date) as next_event
    from states
),
counts as (select event, next_event, count(*) as c from pairs where next_event is not null group by all)
select event, next_event, c / sum(c) over () as tuple_p, c / sum(c) over (partition by event) as transition_p
from counts
""")

MATRIX_BY_YEAR_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select symbol, cast(year(date) as integer) as year, open_gap_state as event,
           lead(open_gap_state) over (partition by symbol order by date) as next_event
    from states
),
counts as (select symbol, year, event, next_event, count(*) as c from pairs where next_event is not null group by all)
select symbol, year, event, next_event,
       c / sum(c) over (partition by symbol, year) as tuple_p,
       c / sum(c) over (partition by symbol, year, event) as transition_p
from counts
""")

NEXT_STATE_FORECAST_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select symbol, relative_move_state as event,
           lead(relative_move_state) over (partition by symbol order by date) as next_event
    from states
),
counts as (select symbol, event, next_event, count(*) as c from pairs where next_event is not null group by all),
probs as (select *, c / sum(c) over (partition by symbol, event) as p from counts),
best as (
    select symbol, event, next_event, p from (
        select *, row_number() over (partition by symbol, event order by p desc, next_event) as rn from probs)
    where rn = 1
),
latest as (
    select symbol, date as last_date, relative_move_state as last_state from (
        select *, row_number() over (partition by symbol order by date desc) as rn from states)
    where rn = 1
)
select l.symbol, l.last_date, l.last_state, coalesce(b.next_event, 'level') as next_state, b.p as probability
from latest l left join best b on b.symbol = l.symbol and b.event = l.last_state
""")

HOLDOUT_ACCURACY_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select symbol, date, relative_move_state as event,
           lead(date) over (partition by symbol order by date) as next_date,
           lead(relative_move_state) over (partition by symbol order by date) as next_event
    from states
),
train as (
    select symbol, event, next_event, count(*) as c from pairs
    where next_event is not null and date < timestamp '2022-01-01' and next_date < timestamp '2022-01-01'
    group by all
),
probs as (select *, c / sum(c) over (partition by symbol, event) as p from train),
best as (
    select symbol, event, next_event as predicted from (
        select *, row_number() over (partition by symbol, event order by p desc, next_event) as rn from probs)
    where rn = 1
),
test as (select * from pairs where next_event is not null and date >= timestamp '2022-01-01')
select t.symbol, count(*) as test_pairs,
       count(*) filter (where coalesce(b.predicted, 'level') = t.next_event) as correct,
       count(*) filter (where coalesce(b.predicted, 'level') = t.next_event) / count(*) as accuracy
from test t left join best b on b.symbol = t.symbol and b.event = t.event
group by t.symbol
""")

TREND_FORECAST_ERROR_SQL = _with(LATEST_BARS_CTE, """
, paired as (
    select symbol, slope_olhc_14 * (x + 1) + intercept_olhc_14 as forecast,
           lead(cast(olhc4 as double)) over (partition by symbol order by date) as next_olhc4
    from features
)
select symbol, count(*) as pairs, avg(next_olhc4 - forecast) as mean_error,
       avg(abs(next_olhc4 - forecast)) as mean_abs_error
from paired where forecast is not null and next_olhc4 is not null group by symbol
""")

BAR_REVISIONS_SQL = _with(CLEANSED_BARS_CTE, """
select symbol, date, count(distinct (open, high, low, close, volume)) as versions,
       count(distinct response_id) as responses
from typed_bars where symbol is not null and date is not null
group by symbol, date having count(distinct (open, high, low, close, volume)) >= 2
""")

HISTORY_GAPS_SQL = _with(LATEST_BARS_CTE, """
, pairs as (
    select symbol, lag(date) over (partition by symbol order by date) as prev_date, date from bars
),
gaps as (
    select symbol, prev_date, date,
           (select count(*) from range(prev_date + interval 1 day, date, interval 1 day) r(d)
            where isodow(d) <= 5) as missing_weekdays
    from pairs where prev_date is not null
)
select symbol, prev_date, date, cast(missing_weekdays as integer) as missing_weekdays
from gaps where missing_weekdays >= 1
""")

OHLC_SANITY_SQL = _with(LATEST_BARS_CTE, """
select symbol, date, open, high, low, close from bars
where open is not null and high is not null and low is not null and close is not null
  and not (low <= open and open <= high and low <= close and close <= high and low > 0)
""")

CHECK_NOT_NULL_SQL = _with(CLEANSED_BARS_CTE, """
select 'symbol' as "column", count(*) filter (where symbol is null) as failures, count(*) as checked from typed_bars
union all select 'date', count(*) filter (where date is null), count(*) from typed_bars
union all select 'open', count(*) filter (where open is null), count(*) from typed_bars
union all select 'high', count(*) filter (where high is null), count(*) from typed_bars
union all select 'low', count(*) filter (where low is null), count(*) from typed_bars
union all select 'close', count(*) filter (where close is null), count(*) from typed_bars
union all select 'volume', count(*) filter (where volume is null), count(*) from typed_bars
""")

QUARANTINE_SQL = _with(CLEANSED_BARS_CTE, """
select response_id, position,
       list_filter([case when symbol is null then 'symbol' end, case when date is null then 'date' end,
                    case when open is null then 'open' end, case when high is null then 'high' end,
                    case when low is null then 'low' end, case when close is null then 'close' end,
                    case when volume is null then 'volume' end], lambda x: x is not null) as bad_columns
from typed_bars
where symbol is null or date is null or open is null or high is null or low is null or close is null
   or volume is null
""")

LATEST_RUN_SQL = """
select id, pipeline_id, started, finished from (
    select *, row_number() over (partition by pipeline_id order by started desc nulls first, id desc) as rn
    from pipeline_runs)
where rn = 1
"""

RUN_OVERVIEW_SQL = """
with latest as (
    select * from (
        select *, row_number() over (partition by pipeline_id order by started desc nulls first, id desc) as rn
        from pipeline_runs) where rn = 1
),
names as (
    select pipeline_id, string_agg(base_name, ',' order by base_name collate c) as pipeline_objects
    from pipeline_objects where base_name is not null group by pipeline_id
)
select p.id as pipeline_id, p.name, n.pipeline_objects, l.id as current_run_id,
       l.started as current_started, l.finished as current_finished
from pipelines p left join names n on n.pipeline_id = p.id left join latest l on l.pipeline_id = p.id
"""

RUN_INTERVALS_SQL = """
with events as (
    select distinct event_id, pipeline_id, action, ts from run_events where action in ('start', 'finish')
),
flagged as (
    select *, action <> coalesce(lag(action) over (partition by pipeline_id order by ts, event_id), 'finish')
              as counted
    from events
),
counted as (
    select *, lead(ts) over (partition by pipeline_id order by ts, event_id) as next_ts
    from flagged where counted
)
select event_id as run_id, pipeline_id, ts as started, next_ts as finished from counted where action = 'start'
"""

RUN_DURATION_STATS_SQL = """
with runs as (""" + RUN_INTERVALS_SQL + """)
select pipeline_id, count(*) as runs, count(*) filter (where finished is null) as open_runs,
       avg(epoch_us(finished) - epoch_us(started)) / 1e6 as mean_seconds,
       max(epoch_us(finished) - epoch_us(started)) / 1e6 as max_seconds
from runs group by pipeline_id
"""

CHECK_UNIQUE_KEY_SQL = """
select 'quote_responses' as table_name, cast(response_id as varchar) as key_value, count(*) as occurrences
from quote_responses where response_id is not null group by 2 having count(*) >= 2
union all
select 'pipelines', cast(id as varchar), count(*) from pipelines where id is not null group by 2 having count(*) >= 2
union all
select 'pipeline_objects', cast(id as varchar), count(*) from pipeline_objects where id is not null
group by 2 having count(*) >= 2
union all
select 'pipeline_runs', cast(id as varchar), count(*) from pipeline_runs where id is not null
group by 2 having count(*) >= 2
union all
select 'run_events', cast(event_id as varchar), count(*) from run_events where event_id is not null
group by 2 having count(*) >= 2
union all
select 'hash_ledger', base_object_name || '|' || hash, count(*) from hash_ledger
where base_object_name is not null and hash is not null group by 2 having count(*) >= 2
"""

CHECK_FOREIGN_KEY_SQL = """
select 'pipeline_objects.pipeline_id' as child, pipeline_id as value, count(*) as rows from pipeline_objects
where pipeline_id is not null and pipeline_id not in (select id from pipelines where id is not null) group by 2
union all
select 'pipeline_runs.pipeline_id', pipeline_id, count(*) from pipeline_runs
where pipeline_id is not null and pipeline_id not in (select id from pipelines where id is not null) group by 2
union all
select 'run_events.pipeline_id', pipeline_id, count(*) from run_events
where pipeline_id is not null and pipeline_id not in (select id from pipelines where id is not null) group by 2
union all
select 'hash_ledger.run_id', run_id, count(*) from hash_ledger
where run_id is not null and run_id not in (select id from pipeline_runs where id is not null) group by 2
union all
select 'hash_ledger.landing_id', landing_id, count(*) from hash_ledger
where landing_id is not null
  and landing_id not in (select response_id from quote_responses where response_id is not null) group by 2
"""

SYMBOL_UNIVERSE_SQL = r"""
with entries as (
    select file_id, upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) as symbol
    from constituent_files, unnest(cast(body::JSON as JSON[])) as u(e)
)
select symbol, count(distinct file_id) as files from entries
where symbol is not null and symbol <> '' group by symbol
"""

SYMBOL_COVERAGE_SQL = _with(LATEST_BARS_CTE, r"""
, universe as (
    select distinct upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) as symbol
    from constituent_files, unnest(cast(body::JSON as JSON[])) as u(e)
    where upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) <> ''
),
spans as (select symbol, count(*) as bars, min(date) as first_date, max(date) as last_date from bars group by 1)
select coalesce(u.symbol, s.symbol) as symbol, u.symbol is not null as listed, coalesce(s.bars, 0) as bars,
       s.first_date, s.last_date
from universe u full join spans s on s.symbol = u.symbol
""")

SCOPE_HISTORY_SQL = _with(LATEST_BARS_CTE, r"""
, universe as (
    select distinct upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) as symbol
    from constituent_files, unnest(cast(body::JSON as JSON[])) as u(e)
)
select symbol, date, open, high, low, close, volume from (
    select *, row_number() over (partition by symbol order by date desc) as rn from bars
    where symbol in (select symbol from universe where symbol is not null)
      and date between timestamp '2014-02-10' and timestamp '2024-02-10')
where rn <= 9999
""")

SYMBOL_VOLATILITY_SQL = _with(LATEST_BARS_CTE, """
, returns as (
    select symbol, date,
           case when lag(close) over w <> 0
                then cast(close as double) / cast(lag(close) over w as double) - 1 end as close_return,
           relative_oc
    from indexed window w as (partition by symbol order by date)
)
select symbol, date, close_return,
       stddev_samp(close_return) over w14 as vol_return_14,
       stddev_samp(relative_oc) over w14 as vol_relative_oc_14
from returns
window w14 as (partition by symbol order by date rows between 13 preceding and current row)
""")

PROVIDER_COVERAGE_GAPS_SQL = _with(LATEST_BARS_CTE, """
, series_bodies as (
    select symbol, body::JSON as j from series_responses where json_valid(body)
),
series_days as (
    select distinct symbol,
           case when regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(k, '%Y-%m-%d') end as date
    from (select symbol, unnest(json_keys(j, '$."Time Series (Daily)"')) as k
          from series_bodies where json_type(j, '$."Time Series (Daily)"') = 'OBJECT')
),
bar_days as (select distinct symbol, date from bars),
series_known as (select * from series_days where date is not null),
common as (select distinct symbol from bar_days intersect select distinct symbol from series_known),
a as (select * from bar_days where symbol in (select symbol from common)),
b as (select * from series_known where symbol in (select symbol from common))
select coalesce(a.symbol, b.symbol) as symbol, coalesce(a.date, b.date) as date,
       case when b.date is null then 'bars_only' else 'series_only' end as present_in
from a full join b on a.symbol = b.symbol and a.date = b.date
where a.date is null or b.date is null
""")

# Series rows: one per day of every body with an object under 'Time Series (Daily)'; each field
# is found by the second word of its header ('4. close' gives close).
SERIES_ROWS_CTE = r"""
series_bodies as (
    select response_id, symbol, received_at, body::JSON as j from series_responses where json_valid(body)
),
series_days as (
    select response_id, symbol, received_at,
           unnest(map_entries(json_transform(j->'$."Time Series (Daily)"',
                                             '"MAP(VARCHAR, MAP(VARCHAR, VARCHAR))"'))) as e
    from series_bodies where json_type(j->'$."Time Series (Daily)"') = 'OBJECT'
),
series_fields as (
    select response_id, symbol, received_at, e.key as day,
           list_filter(map_entries(e.value), lambda x: trim(split_part(x.key, ' ', 2)) = 'open')[1].value as open,
           list_filter(map_entries(e.value), lambda x: trim(split_part(x.key, ' ', 2)) = 'high')[1].value as high,
           list_filter(map_entries(e.value), lambda x: trim(split_part(x.key, ' ', 2)) = 'low')[1].value as low,
           list_filter(map_entries(e.value), lambda x: trim(split_part(x.key, ' ', 2)) = 'close')[1].value as close,
           list_filter(map_entries(e.value), lambda x: trim(split_part(x.key, ' ', 2)) = 'volume')[1].value
               as volume
    from series_days
),
series_rows as (
    select response_id, symbol, received_at,
           case when regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(day, '%Y-%m-%d') end
               as date,
           try_cast(open as double) as open, try_cast(high as double) as high,
           try_cast(low as double) as low, try_cast(close as double) as close,
           case when regexp_full_match(trim(volume), '[+-]?[0-9]+') then try_cast(trim(volume) as bigint) end
               as volume
    from series_fields
)"""

DAILY_SERIES_SQL = _with(SERIES_ROWS_CTE, """
select response_id, symbol, date, open, high, low, close, volume from series_rows
""")

PROVIDER_RECONCILIATION_SQL = _with(LATEST_BARS_CTE + "," + SERIES_ROWS_CTE, """
, series_close as (
    select symbol, date, close from (
        select *, row_number() over (partition by symbol, date order by received_at desc, response_id desc) as rn
        from series_rows where close is not null)
    where rn = 1
)
select a.symbol, a.date, a.close as close_a, b.close as close_b, b.close - cast(a.close as double) as diff
from bars a join series_close b on a.symbol = b.symbol and a.date = b.date
where a.close is not null
""")

# The run open for each response's object when it arrived, by scanning every owner's runs.
STAMPED_RESPONSES_CTE = """
owners as (
    select distinct lower(base_name) as object_key, pipeline_id from pipeline_objects where base_name is not null
),
candidates as (
    select r.response_id, u.id, u.started, u.finished,
           row_number() over (partition by r.response_id order by u.started desc, u.id desc) as rn
    from quote_responses r
    join owners o on o.object_key = lower(r.object_name)
    join pipeline_runs u on u.pipeline_id = o.pipeline_id and u.started is not null
                        and u.started <= r.received_at
),
stamped as (
    select r.response_id, r.object_name, r.received_at, r.body,
           case when c.finished is null or c.finished > r.received_at then c.id end as run_id
    from quote_responses r left join (select * from candidates where rn = 1) c on c.response_id = r.response_id
)"""

STAMP_LINEAGE_SQL = _with(STAMPED_RESPONSES_CTE, """
select response_id as landing_id, received_at as _landing_timestamp, run_id as _run_id from stamped
""")

REJECTED_RESPONSES_SQL = _with(STAMPED_RESPONSES_CTE, """
select response_id, object_name, received_at,
       case when not coalesce(json_valid(body), false) then 'invalid_json' else 'no_open_run' end as reason
from stamped
where not coalesce(json_valid(body), false) or run_id is null
""")

OPEN_RUN_BY_OBJECT_SQL = """
with latest as (
    select * from (
        select *, row_number() over (partition by pipeline_id order by started desc nulls first, id desc) as rn
        from pipeline_runs) where rn = 1
),
owners as (
    select distinct lower(base_name) as object_key, pipeline_id from pipeline_objects where base_name is not null
),
names as (select distinct object_name from quote_responses)
select n.object_name,
       (select max(l.id) from owners o join latest l on l.pipeline_id = o.pipeline_id
        where o.object_key = lower(n.object_name) and l.finished is null) as current_run_id
from names n
"""

# The values of each bar from one response to the next that changed them.
BAR_VERSIONS_CTE = CLEANSED_BARS_CTE + """,
per_response as (
    select * from (
        select *, row_number() over (partition by symbol, date, response_id order by position) as rn
        from typed_bars where symbol is not null and date is not null)
    where rn = 1
),
compared as (
    select *, row_number() over w = 1 or (open, high, low, close, volume) is distinct from
              (lag(open) over w, lag(high) over w, lag(low) over w, lag(close) over w, lag(volume) over w) as begins
    from per_response window w as (partition by symbol, date order by response_id)
),
versions as (
    select symbol, date, row_number() over w as version, open, high, low, close, volume,
           response_id as from_response_id, lead(response_id) over w as to_response_id
    from compared where begins window w as (partition by symbol, date order by response_id)
)"""

BAR_VERSIONS_SQL = _with(BAR_VERSIONS_CTE, "select * from versions")

FEATURES_AS_FIRST_KNOWN_SQL = _with(BAR_VERSIONS_CTE, """
, moments as (
    select symbol, date, from_response_id as first_response_id, 'then' as moment, from_response_id as until
    from versions where version = 1
    union all
    select symbol, date, from_response_id, 'now', 9223372036854775807 from versions where version = 1
),
frames as (
    select m.*, cast(cast((v.open + v.high + v.low + v.close) * 0.25 as decimal(17,6)) as double) as y, v.volume,
           row_number() over (partition by m.symbol, m.date, m.moment order by v.date desc) as back
    from moments m join versions v on v.symbol = m.symbol and v.date <= m.date and v.from_response_id <= m.until
                                  and (v.to_response_id is null or v.to_response_id > m.until)
    qualify back <= 14
),
trends as (
    select symbol, date, first_response_id, moment, avg(volume) as ma_vol,
           case when count(y) >= 2 then regr_slope(y, -back) end as slope
    from frames group by all
)
select symbol, date, first_response_id,
       max(slope) filter (where moment = 'then') as slope_then, max(ma_vol) filter (where moment = 'then') as ma_vol_then,
       max(slope) filter (where moment = 'now') as slope_now, max(ma_vol) filter (where moment = 'now') as ma_vol_now
from trends group by all
""")

COMPACT_LANDING_SQL = _with(FLATTENED_BARS_CTE, """
, latest as (
    select max(response_id) as response_id from text_bars where symbol is not null and date is not null
    group by symbol, date
)
select response_id, coalesce(e.bars, 0) as bars, coalesce(l.used, 0) as used, l.used is not null as kept
from quote_responses
left join (select response_id, count(*) as bars from text_bars group by 1) e using (response_id)
left join (select response_id, count(*) as used from latest group by 1) l using (response_id)
""")

SECTOR_INDEX_SQL = _with(LATEST_BARS_CTE, r"""
, sectors as (
    select upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) as symbol, e->>'Sector' as sector
    from constituent_files, unnest(cast(body::JSON as JSON[])) with ordinality as u(e, place)
    where e->>'Sector' is not null
    qualify row_number() over (partition by symbol order by loaded_at desc, file_id desc, place) = 1
),
returns as (
    select symbol, date, cast(close as double) / nullif(lag(close) over (partition by symbol order by date), 0) - 1 as ret
    from bars
),
daily as (
    select coalesce(s.sector, 'Unclassified') as sector, date, count(*) as members, avg(ret) as mean_return
    from returns left join sectors s using (symbol) where ret is not null group by 1, 2
)
select *, 100 * product(1 + mean_return) over (partition by sector order by date) as level from daily
""")

DOWNLOAD_PLAN_SQL = _with(LATEST_BARS_CTE, r"""
, universe as (
    select distinct upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) as symbol
    from constituent_files, unnest(cast(body::JSON as JSON[])) as u(e)
    where upper(regexp_replace(e->>'Symbol', '^\s+|\s+$', '', 'g')) <> ''
),
market as (
    select date, row_number() over (order by date) as n from (
        select distinct date from bars where date between timestamp '2014-02-10' and timestamp '2024-02-10')
),
lacking as (
    select u.symbol, m.date, m.n - row_number() over (partition by u.symbol order by m.n) as stretch
    from universe u cross join market m
    where not exists (select 1 from bars b where b.symbol = u.symbol and b.date = m.date)
)
select symbol, min(date) as from_date, max(date) as to_date, count(*) as days
from lacking group by symbol, stretch
""")

TREND_BACKTEST_SQL = _with(LATEST_BARS_CTE, """
, trends as (
    select symbol, date, close,
           count(y) over w14 * sum(case when y is not null then x * y end) over w14
             > sum(case when y is not null then x end) over w14 * sum(y) over w14 as rising
    from (select *, cast(olhc4 * 1000000 as hugeint) as y from indexed)
    window w14 as (partition by symbol order by date rows between 13 preceding and current row)
),
days as (
    select symbol, date, cast(close as double) / lag(close) over w as g,
           coalesce(lag(rising) over w, false) as held, row_number() over w as rn
    from trends where close > 0 window w as (partition by symbol order by date)
),
rule as (
    select *, exp(sum(case when held then ln(g) else 0 end) over (partition by symbol order by date)) as v
    from days where rn > 1
),
falls as (
    select *, 1 - v / greatest(1, max(v) over (partition by symbol order by date)) as fall from rule
)
select symbol, count(*) as days, count(*) filter (where held) as days_held, product(g) as hold_growth,
       product(case when held then g else 1 end) as rule_growth, max(fall) as max_drawdown
from falls group by symbol
""")

PEER_CORRELATIONS_SQL = _with(LATEST_BARS_CTE, """
, returns as (
    select symbol, date, ret from (
        select symbol, date, cast(close as double) / nullif(lag(close) over (partition by symbol order by date), 0) - 1 as ret
        from bars)
    where ret is not null
),
pairs as (
    select a.symbol, b.symbol as peer, corr(a.ret, b.ret) as correlation, count(*) as days
    from returns a join returns b on a.date = b.date and a.symbol <> b.symbol
    group by all
    having count(*) >= 60 and min(a.ret) < max(a.ret) and min(b.ret) < max(b.ret)
)
select * from (
    select symbol, row_number() over (partition by symbol order by round(correlation, 6) desc, peer) as rank,
           peer, correlation, days
    from pairs)
where rank <= 5
""")

ROLLBACK_RUNS_SQL = _with(CLEANSED_BARS_CTE + "," + STAMPED_RESPONSES_CTE, """
, landed_bars as (
    select t.*, exists (select 1 from pipeline_runs u where u.id = s.run_id and u.started >= timestamp '2022-01-01') as gone
    from typed_bars t join stamped s on s.response_id = t.response_id and s.run_id is not null
    where t.symbol is not null and t.date is not null
),
was as (
    select * from landed_bars
    qualify row_number() over (partition by symbol, date order by response_id desc, position) = 1
),
now as (
    select * from landed_bars where not gone
    qualify row_number() over (partition by symbol, date order by response_id desc, position) = 1
)
select w.symbol, w.date, case when n.response_id is null then 'removed' else 'restored' end as change,
       n.open, n.high, n.low, n.close, n.volume
from was w left join now n on n.symbol = w.symbol and n.date = w.date
where n.response_id is null
   or (w.open, w.high, w.low, w.close, w.volume) is distinct from (n.open, n.high, n.low, n.close, n.volume)
""")


OVERLAPPING_RUNS_SQL = """
with owned as (
    select distinct lower(base_name) as object_key, pipeline_id from pipeline_objects where base_name is not null
),
opened as (
    select object_key, id, started, coalesce(finished, timestamp '9999-01-01') as finished
    from pipeline_runs join owned using (pipeline_id)
    where started is not null and (finished is null or finished > started)
),
pairs as (
    select a.object_key, a.id, b.id as other, greatest(a.started, b.started) as since, least(a.finished, b.finished) as until
    from opened a join opened b on a.object_key = b.object_key and a.id <> b.id
        and a.started < b.finished and b.started < a.finished
)
select object_key, id as run_id, count(distinct other) as overlaps, count(distinct response_id) as shared_responses
from pairs p left join quote_responses r
    on lower(r.object_name) = p.object_key and r.received_at >= p.since and r.received_at < p.until
group by all
"""

OVERDUE_RUNS_SQL = f"""
with runs as ({RUN_INTERVALS_SQL}), clock as (select max(ts) as now from run_events)
select run_id, pipeline_id, started, finished, started + interval 24 hours as overdue_at
from runs, clock where coalesce(finished, now) > started + interval 24 hours
"""

ARRIVAL_SESSIONS_SQL = f"""
with stamped as ({STAMP_LINEAGE_SQL}),
marked as (
    select lower(object_name) as object_key, received_at, _run_id,
           received_at > lag(received_at) over (partition by lower(object_name) order by received_at) + interval 6 hours as later
    from quote_responses join stamped on landing_id = response_id
),
numbered as (
    select *, count(*) filter (where later) over (partition by object_key order by received_at) as burst from marked
)
select object_key, min(received_at) as started, max(received_at) as ended, count(*) as responses,
       count(*) filter (where _run_id is null) as without_run
from numbered group by object_key, burst
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "flatten_quotes": FLATTEN_QUOTES_SQL,
        "cleanse_prices": CLEANSE_PRICES_SQL,
        "cleanse_volume": CLEANSE_VOLUME_SQL,
        "dedupe_bars": LATEST_BARS_SQL,
        "trend_features": TREND_FEATURES_SQL,
        "typical_price": TYPICAL_PRICE_SQL,
        "price_deltas": PRICE_DELTAS_SQL,
        "relative_deltas": RELATIVE_DELTAS_SQL,
        "bar_index": BAR_INDEX_SQL,
        "moving_avg_volume": MOVING_AVG_VOLUME_SQL,
        "moving_avg_price": MOVING_AVG_PRICE_SQL,
        "rolling_slope": ROLLING_SLOPE_SQL,
        "rolling_intercept": ROLLING_INTERCEPT_SQL,
        "slope_angle": SLOPE_ANGLE_SQL,
        "classify_states": CLASSIFY_STATES_SQL,
        "previous_value": PREVIOUS_VALUE_SQL,
        "adjacent_states": ADJACENT_STATES_SQL,
        "transition_counts": TRANSITION_COUNTS_SQL,
        "markov_open_gap": OPEN_GAP_MATRIX_SQL,
        "markov_typical_price": TYPICAL_PRICE_MATRIX_SQL,
        "markov_relative_move": RELATIVE_MOVE_MATRIX_SQL,
        "transition_matrix": VOLUME_CHANGE_MATRIX_SQL,
        "markov_pooled_matrix": POOLED_MATRIX_SQL,
        "transition_matrix_by_year": MATRIX_BY_YEAR_SQL,
        "markov_next_state_forecast": NEXT_STATE_FORECAST_SQL,
        "markov_holdout_accuracy": HOLDOUT_ACCURACY_SQL,
        "trend_forecast_error": TREND_FORECAST_ERROR_SQL,
        "bar_revisions": BAR_REVISIONS_SQL,
        "history_gaps": HISTORY_GAPS_SQL,
        "ohlc_sanity_check": OHLC_SANITY_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "quarantine_bad_bars": QUARANTINE_SQL,
        "latest_run": LATEST_RUN_SQL,
        "run_overview": RUN_OVERVIEW_SQL,
        "run_intervals": RUN_INTERVALS_SQL,
        "run_duration_stats": RUN_DURATION_STATS_SQL,
        "check_unique_key": CHECK_UNIQUE_KEY_SQL,
        "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
        "symbol_universe": SYMBOL_UNIVERSE_SQL,
        "symbol_coverage": SYMBOL_COVERAGE_SQL,
        "scope_history": SCOPE_HISTORY_SQL,
        "symbol_volatility": SYMBOL_VOLATILITY_SQL,
        "provider_coverage_gaps": PROVIDER_COVERAGE_GAPS_SQL,
        "daily_series_ingest": DAILY_SERIES_SQL,
        "provider_reconciliation": PROVIDER_RECONCILIATION_SQL,
        "stamp_lineage": STAMP_LINEAGE_SQL,
        "reject_invalid_payloads": REJECTED_RESPONSES_SQL,
        "open_run_by_object": OPEN_RUN_BY_OBJECT_SQL,
        "bar_versions": BAR_VERSIONS_SQL,
        "download_plan": DOWNLOAD_PLAN_SQL,
        "trend_backtest": TREND_BACKTEST_SQL,
        "peer_correlations": PEER_CORRELATIONS_SQL,
        "rollback_runs": ROLLBACK_RUNS_SQL,
        "overlapping_runs": OVERLAPPING_RUNS_SQL,
        "overdue_runs_stream": OVERDUE_RUNS_SQL,
        "arrival_sessions": ARRIVAL_SESSIONS_SQL,
        "features_as_first_known": FEATURES_AS_FIRST_KNOWN_SQL,
        "compact_landing": COMPACT_LANDING_SQL,
        "sector_index": SECTOR_INDEX_SQL,
    }
