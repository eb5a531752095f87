"""Reference SQL for the jobs whose result plain SQL can state.

Each statement reads the tables as views under their own names (DuckDB
dialect) and states what the job of the same name returns.  Tests run both
and compare the rows.  Jobs whose output carries the wall-clock run time, a
random sample, an estimate or a Unicode normalisation have no entry here;
they are checked by property tests instead.
"""

from __future__ import annotations

# The shipped checks as SQL conditions: notEmpty fails on null or exactly "",
# notNull on null.
_FP = "(policy_number IS NULL OR policy_number = '')"
_FQ = "(plate_number IS NULL OR plate_number = '')"
_FA = "(driver_age IS NULL)"
_FAIL = f"({_FP} OR {_FQ} OR {_FA})"
_ERRORS = (
    "list_filter([CASE WHEN {fp} THEN {{'field': 'policy_number', 'rule': 'notEmpty', 'message': 'policy_number is empty'}} END, "
    "CASE WHEN {fq} THEN {{'field': 'plate_number', 'rule': 'notEmpty', 'message': 'plate_number is empty'}} END, "
    "CASE WHEN {fa} THEN {{'field': 'driver_age', 'rule': 'notNull', 'message': 'driver_age is null'}} END], lambda x: x IS NOT NULL)"
).format(fp=_FP, fq=_FQ, fa=_FA)
_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"
_HOUR = "to_timestamp(floor(epoch_us({c}) / 3600000000) * 3600)"

VALIDATE_ERRORS_SQL = f"""
SELECT submission_id, batch_id, line_no, 0 AS pos, 'policy_number' AS field, 'notEmpty' AS rule,
       'policy_number is empty' AS message
FROM policy_submissions WHERE {_FP}
UNION ALL
SELECT submission_id, batch_id, line_no, CAST({_FP} AS INTEGER), 'plate_number', 'notEmpty', 'plate_number is empty'
FROM policy_submissions WHERE {_FQ}
UNION ALL
SELECT submission_id, batch_id, line_no, CAST({_FP} AS INTEGER) + CAST({_FQ} AS INTEGER), 'driver_age', 'notNull',
       'driver_age is null'
FROM policy_submissions WHERE {_FA}
"""

VALIDATE_ACCEPTED_SQL = f"SELECT * FROM policy_submissions WHERE NOT {_FAIL}"

VALIDATE_REJECTED_SQL = f"""
SELECT submission_id, batch_id, line_no, policy_number, driver_age, plate_number, {_ERRORS} AS validation_errors
FROM policy_submissions WHERE {_FAIL}
"""

RULE_NOT_NULL_SQL = f"""
SELECT submission_id, batch_id, line_no, 'driver_age' AS field, 'notNull' AS rule, 'driver_age is null' AS message
FROM policy_submissions WHERE {_FA}
"""

RULE_NOT_EMPTY_SQL = f"""
SELECT submission_id, batch_id, line_no, 'policy_number' AS field, 'notEmpty' AS rule,
       'policy_number is empty' AS message, policy_number IS NULL AS is_null
FROM policy_submissions WHERE {_FP}
UNION ALL
SELECT submission_id, batch_id, line_no, 'plate_number', 'notEmpty', 'plate_number is empty', plate_number IS NULL
FROM policy_submissions WHERE {_FQ}
"""

RULE_CUSTOM_PARAM_SQL = """
SELECT submission_id, batch_id, line_no, driver_age, 'driver_age' AS field, 'min:18' AS rule,
       'driver_age is below 18' AS message
FROM policy_submissions WHERE driver_age < 18
UNION ALL
SELECT submission_id, batch_id, line_no, driver_age, 'driver_age', 'max:99', 'driver_age is above 99'
FROM policy_submissions WHERE driver_age > 99
"""

NESTED_FIELD_VALIDATION_SQL = """
SELECT submission_id, batch_id, line_no, vehicle IS NULL AS vehicle_null,
       concat_ws(',', CASE WHEN vehicle.make IS NULL THEN 'vehicle.make' END,
                      CASE WHEN vehicle.year IS NULL THEN 'vehicle.year' END) AS failed_fields
FROM policy_submissions WHERE vehicle.make IS NULL OR vehicle.year IS NULL
"""

COLLECTION_FIELD_VALIDATION_SQL = """
SELECT submission_id, batch_id, line_no, named_drivers IS NULL AS is_null, 'notEmpty' AS rule,
       'named_drivers is empty' AS message
FROM policy_submissions WHERE named_drivers IS NULL OR len(named_drivers) = 0
"""

PREVIEW_ROWS_SQL = f"""
WITH s AS (
  SELECT CASE WHEN {_FAIL} THEN 'ko' ELSE 'ok' END AS side, submission_id, batch_id, line_no,
         policy_number, driver_age, plate_number
  FROM policy_submissions),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY side ORDER BY submission_id, batch_id, line_no) AS INTEGER) AS rank
  FROM s)
SELECT side, rank, submission_id, policy_number, driver_age, plate_number FROM r WHERE rank <= 20
"""

AUDIT_COUNTS_SQL = f"""
WITH c AS (SELECT count(*) AS n, CAST(count_if({_FAIL}) AS BIGINT) AS ko FROM policy_submissions)
SELECT 'source' AS stage, n AS row_count FROM c
UNION ALL SELECT 'validation_ok', n - ko FROM c
UNION ALL SELECT 'validation_ko', ko FROM c
UNION ALL SELECT 'raw-ok', n - ko FROM c
UNION ALL SELECT 'raw-ko', ko FROM c
"""

CHAINED_VALIDATION_FLOW_SQL = f"""
SELECT submission_id,
  CASE WHEN {_FAIL} THEN 'step1' WHEN driver_age < 18 OR driver_age > 99 THEN 'step2' ELSE 'accepted' END AS stage,
  CASE WHEN {_FAIL} THEN concat_ws(',', CASE WHEN {_FP} THEN 'policy_number' END,
                                        CASE WHEN {_FQ} THEN 'plate_number' END,
                                        CASE WHEN {_FA} THEN 'driver_age' END)
       ELSE concat_ws(',', CASE WHEN driver_age < 18 THEN 'driver_age' END,
                           CASE WHEN driver_age > 99 THEN 'driver_age' END) END AS error_fields,
  CASE WHEN {_FAIL} THEN concat_ws(',', CASE WHEN {_FP} THEN 'notEmpty' END,
                                        CASE WHEN {_FQ} THEN 'notEmpty' END,
                                        CASE WHEN {_FA} THEN 'notNull' END)
       ELSE concat_ws(',', CASE WHEN driver_age < 18 THEN 'min:18' END,
                           CASE WHEN driver_age > 99 THEN 'max:99' END) END AS error_rules
FROM policy_submissions
"""

SINK_SINGLE_FILE_SQL = f"SELECT CAST(1 AS BIGINT) AS data_files, count(*) AS rows FROM policy_submissions WHERE NOT {_FAIL}"

SCAN_FORMATS_SQL = """
SELECT f.format, (SELECT count(*) FROM policy_submissions) AS rows_read, true AS identical
FROM (VALUES ('json'), ('parquet'), ('orc'), ('csv')) AS f(format)
"""

SINK_FORMATS_SQL = f"""
SELECT f.format, submission_id, CAST(to_json({_ERRORS}) AS VARCHAR) AS errors_json
FROM policy_submissions, (VALUES ('json'), ('parquet'), ('orc'), ('csv')) AS f(format)
WHERE {_FAIL}
"""

SINK_SAVE_MODES_SQL = """
WITH a AS (SELECT count(*) AS n FROM policy_submissions WHERE batch_id % 2 = 1),
     b AS (SELECT count(*) AS n FROM policy_submissions WHERE batch_id % 2 = 0)
SELECT 'overwrite' AS mode, false AS second_failed, (SELECT n FROM b) AS rows_after
UNION ALL SELECT 'append', false, (SELECT n FROM a) + (SELECT n FROM b)
UNION ALL SELECT 'ignore', false, (SELECT n FROM a)
UNION ALL SELECT 'error', true, (SELECT n FROM a)
UNION ALL SELECT 'errorifexists', true, (SELECT n FROM a)
"""

SINK_ROUTING_SQL = f"""
WITH c AS (SELECT count(*) AS n, CAST(count_if({_FAIL}) AS BIGINT) AS ko FROM policy_submissions)
SELECT 'raw-ok' AS sink, 'ok_main' AS path, n - ko AS rows FROM c
UNION ALL SELECT 'raw-ok', 'ok_mirror', n - ko FROM c
UNION ALL SELECT 'raw-ko', 'ko_main', ko FROM c
"""

PARTITIONED_ACCEPTED_BY_DAY_SQL = f"""
SELECT {_UTC_DATE.format(c='received_at')} AS received_date, count(*) AS rows
FROM policy_submissions WHERE NOT {_FAIL} GROUP BY 1
"""

REJECTION_REASONS_SUMMARY_SQL = f"""
WITH t AS (
  SELECT CAST(count_if({_FAIL}) AS BIGINT) AS rejected,
         CAST(count_if({_FP}) AS BIGINT) AS fp, CAST(count_if(policy_number IS NULL) AS BIGINT) AS np,
         CAST(count_if({_FQ}) AS BIGINT) AS fq, CAST(count_if(plate_number IS NULL) AS BIGINT) AS nq,
         CAST(count_if({_FA}) AS BIGINT) AS fa
  FROM policy_submissions),
r AS (
  SELECT 'policy_number' AS field, 'notEmpty' AS rule, 'policy_number is empty' AS message, fp AS errors,
         np AS null_values, rejected FROM t
  UNION ALL SELECT 'plate_number', 'notEmpty', 'plate_number is empty', fq, nq, rejected FROM t
  UNION ALL SELECT 'driver_age', 'notNull', 'driver_age is null', fa, fa, rejected FROM t)
SELECT field, rule, message, errors, null_values, errors / rejected AS share_of_rejected FROM r WHERE errors > 0
"""

_PER_BATCH = f"""
SELECT batch_id, count(*) AS rows, CAST(count_if({_FAIL}) AS BIGINT) AS rejected_rows
FROM policy_submissions GROUP BY batch_id
"""

REJECTION_RATE_BY_BATCH_SQL = f"""
WITH p AS ({_PER_BATCH})
SELECT b.batch_id, b.broker_id, coalesce(p.rows, 0) AS rows,
       coalesce(p.rows, 0) - coalesce(p.rejected_rows, 0) AS accepted_rows,
       coalesce(p.rejected_rows, 0) AS rejected_rows,
       CASE WHEN coalesce(p.rows, 0) > 0 THEN p.rejected_rows / p.rows END AS reject_rate
FROM intake_batches b LEFT JOIN p USING (batch_id)
WHERE b.source_name = 'policy_records'
"""

_PER_BROKER = f"""
WITH p AS ({_PER_BATCH})
SELECT b.broker_id, CAST(sum(p.rows) AS BIGINT) AS rows, CAST(sum(p.rejected_rows) AS BIGINT) AS rejected_rows
FROM p LEFT JOIN intake_batches b USING (batch_id) GROUP BY b.broker_id
"""

REJECTION_RATE_BY_BROKER_SQL = f"""
WITH k AS ({_PER_BROKER})
SELECT k.broker_id, r.broker_code, r.broker_id IS NOT NULL AS known, k.rows, k.rejected_rows,
       k.rejected_rows / k.rows AS reject_rate
FROM k LEFT JOIN brokers r ON k.broker_id = r.broker_id
"""

TOP_REJECTING_BROKERS_SQL = f"""
WITH k AS ({_PER_BROKER}),
r AS (SELECT k.broker_id, r.broker_code, k.rejected_rows, k.rows,
             CAST(row_number() OVER (ORDER BY k.rejected_rows DESC, k.broker_id) AS INTEGER) AS rank
      FROM k JOIN brokers r ON k.broker_id = r.broker_id)
SELECT rank, broker_id, broker_code, rejected_rows, rows FROM r WHERE rank <= 10
"""

BATCH_COUNT_RECONCILIATION_SQL = """
WITH t AS (SELECT batch_id, count(*) AS n FROM policy_submissions GROUP BY batch_id),
     l AS (SELECT batch_id, count(*) AS n FROM policy_lines GROUP BY batch_id),
     a AS (SELECT b.batch_id, b.source_name, b.declared_rows,
                  CASE WHEN b.source_name = 'policy_records' THEN coalesce(t.n, 0)
                       WHEN b.source_name = 'policy_inputs' THEN coalesce(l.n, 0) ELSE 0 END AS actual_rows
           FROM intake_batches b LEFT JOIN t USING (batch_id) LEFT JOIN l USING (batch_id))
SELECT batch_id, source_name, declared_rows, actual_rows, actual_rows - declared_rows AS difference,
       CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN actual_rows = declared_rows THEN 'match'
            ELSE 'mismatch' END AS status
FROM a
"""

HOURLY_INTAKE_VOLUME_SQL = f"""
SELECT {_HOUR.format(c='received_at')} AS window_start,
       {_HOUR.format(c='received_at')} + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(*) - CAST(count_if({_FAIL}) AS BIGINT) AS accepted_rows,
       CAST(count_if({_FAIL}) AS BIGINT) AS rejected_rows
FROM policy_submissions GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT batch_id, CAST(count_if(epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS BIGINT) AS late_rows,
       count(*) AS rows, max((epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0) AS max_lag_hours
FROM policy_submissions GROUP BY batch_id
HAVING count_if(epoch_us(received_at) - epoch_us(event_time) > 86400000000) > 0
"""

SLIDING_REJECTION_RATE_SQL = f"""
WITH h AS (SELECT floor(epoch_us(event_time) / 3600000000) AS hour, count(*) AS rows,
                  CAST(count_if({_FAIL}) AS BIGINT) AS rejected FROM policy_submissions GROUP BY 1),
w AS (SELECT hour - k AS start_hour, rows, rejected FROM h, range(0, 24) AS r(k))
SELECT to_timestamp(start_hour * 3600) AS window_start, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(rejected) AS BIGINT) AS rejected_rows, sum(rejected) / sum(rows) AS reject_rate
FROM w GROUP BY start_hour
"""

RUNNING_REJECTIONS_PER_BROKER_SQL = f"""
WITH p AS ({_PER_BATCH}),
j AS (SELECT b.broker_id, b.batch_id, b.received_at, p.rows, p.rejected_rows
      FROM intake_batches b JOIN p USING (batch_id)
      WHERE b.source_name = 'policy_records' AND b.broker_id IS NOT NULL)
SELECT broker_id, batch_id, received_at, rows AS batch_rows, rejected_rows AS batch_rejected,
       CAST(sum(rows) OVER w AS BIGINT) AS cumulative_rows, CAST(sum(rejected_rows) OVER w AS BIGINT) AS cumulative_rejected
FROM j WINDOW w AS (PARTITION BY broker_id ORDER BY received_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DAILY_ERROR_TREND_SQL = f"""
WITH d AS (SELECT {_UTC_DATE.format(c='event_time')} AS event_date, count(*) AS day_rows,
                  CAST(count_if({_FP}) AS BIGINT) AS p, CAST(count_if({_FQ}) AS BIGINT) AS q,
                  CAST(count_if({_FA}) AS BIGINT) AS a
           FROM policy_submissions GROUP BY 1),
r AS (SELECT event_date, 'policy_number' AS field, p AS errors, day_rows FROM d
      UNION ALL SELECT event_date, 'plate_number', q, day_rows FROM d
      UNION ALL SELECT event_date, 'driver_age', a, day_rows FROM d)
SELECT event_date, field, errors, day_rows FROM r WHERE errors > 0
"""

BATCH_REJECTION_ANOMALIES_SQL = f"""
WITH p AS (SELECT batch_id, rows, rejected_rows / rows AS reject_rate FROM ({_PER_BATCH})),
s AS (SELECT avg(reject_rate) AS mean_rate, stddev_pop(reject_rate) AS sd_rate FROM p)
SELECT p.batch_id, b.broker_id, p.rows, p.reject_rate, s.mean_rate, s.sd_rate
FROM p CROSS JOIN s LEFT JOIN intake_batches b USING (batch_id)
WHERE p.rows >= 20 AND p.reject_rate > s.mean_rate + 3 * s.sd_rate
"""

BROKER_REFERENCE_CHECK_SQL = """
SELECT b.batch_id, b.broker_id,
       CASE WHEN b.broker_id IS NULL THEN 'missing' WHEN r.broker_id IS NULL THEN 'unknown'
            WHEN NOT r.active THEN 'inactive' END AS problem
FROM intake_batches b LEFT JOIN brokers r ON b.broker_id = r.broker_id
WHERE b.broker_id IS NULL OR r.broker_id IS NULL OR NOT r.active
"""

BROKER_ACTIVITY_SESSIONS_SQL = """
WITH o AS (SELECT broker_id, received_at, declared_rows,
                  lag(received_at) OVER (PARTITION BY broker_id ORDER BY received_at) AS prev
           FROM intake_batches WHERE broker_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR received_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY broker_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT broker_id, min(received_at) AS session_start, max(received_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS batches, CAST(sum(declared_rows) AS BIGINT) AS declared_rows
FROM s GROUP BY broker_id, sid
"""

FIELD_COMPLETENESS_PROFILE_SQL = """
WITH t AS (SELECT * FROM policy_submissions), n AS (SELECT count(*) AS rows FROM t)
SELECT 'submission_id' AS column_name, (SELECT rows FROM n) AS rows, count(*) FILTER (submission_id IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS blanks, 0::BIGINT AS nans FROM t
UNION ALL SELECT 'batch_id', (SELECT rows FROM n), count(*) FILTER (batch_id IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'line_no', (SELECT rows FROM n), count(*) FILTER (line_no IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'policy_number', (SELECT rows FROM n), count(*) FILTER (policy_number IS NULL), count(*) FILTER (policy_number = ''), count(*) FILTER (regexp_matches(policy_number, '^\\s+$')), 0 FROM t
UNION ALL SELECT 'driver_age', (SELECT rows FROM n), count(*) FILTER (driver_age IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'plate_number', (SELECT rows FROM n), count(*) FILTER (plate_number IS NULL), count(*) FILTER (plate_number = ''), count(*) FILTER (regexp_matches(plate_number, '^\\s+$')), 0 FROM t
UNION ALL SELECT 'premium', (SELECT rows FROM n), count(*) FILTER (premium IS NULL), 0, 0, count(*) FILTER (isnan(premium)) FROM t
UNION ALL SELECT 'start_date', (SELECT rows FROM n), count(*) FILTER (start_date IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'channel', (SELECT rows FROM n), count(*) FILTER (channel IS NULL), count(*) FILTER (channel = ''), count(*) FILTER (regexp_matches(channel, '^\\s+$')), 0 FROM t
UNION ALL SELECT 'vehicle', (SELECT rows FROM n), count(*) FILTER (vehicle IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'named_drivers', (SELECT rows FROM n), count(*) FILTER (named_drivers IS NULL), count(*) FILTER (len(named_drivers) = 0), 0, 0 FROM t
UNION ALL SELECT 'is_renewal', (SELECT rows FROM n), count(*) FILTER (is_renewal IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'event_time', (SELECT rows FROM n), count(*) FILTER (event_time IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'received_at', (SELECT rows FROM n), count(*) FILTER (received_at IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'notes', (SELECT rows FROM n), count(*) FILTER (notes IS NULL), count(*) FILTER (notes = ''), count(*) FILTER (regexp_matches(notes, '^\\s+$')), 0 FROM t
"""

_LATEST_RUN = """
WITH x AS (
  SELECT batch_id, count(*) AS attempts, CAST(count_if(lower(status) = 'failed') AS BIGINT) AS failed_runs,
         arg_max({'s': status, 'b': started_at, 'f': finished_at}, attempt) AS l
  FROM ingest_runs GROUP BY batch_id)
SELECT batch_id, attempts, failed_runs, lower(l.s) AS last_status, l.b AS last_started_at, l.f AS last_finished_at
FROM x
"""

RUN_STATUS_LATEST_SQL = _LATEST_RUN

INGEST_LATENCY_BY_DAY_SQL = """
WITH c AS (SELECT batch_id, min(finished_at) AS committed_at FROM ingest_runs
           WHERE lower(status) = 'committed' AND finished_at IS NOT NULL GROUP BY batch_id),
j AS (SELECT b.received_at, c.committed_at,
             (epoch_us(c.committed_at) - epoch_us(b.received_at)) / 1000000.0 AS latency_s
      FROM intake_batches b LEFT JOIN c USING (batch_id))
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS batches,
       CAST(count_if(committed_at IS NULL) AS BIGINT) AS waiting, avg(latency_s) AS avg_latency_s,
       max(latency_s) AS max_latency_s
FROM j GROUP BY 1
"""

LATEST_SUBMISSION_PER_POLICY_SQL = """
SELECT policy_number, arg_max(submission_id, (event_time, received_at, submission_id)) AS submission_id,
       arg_max(batch_id, (event_time, received_at, submission_id)) AS batch_id,
       arg_max(event_time, (event_time, received_at, submission_id)) AS event_time, count(*) AS submissions
FROM policy_submissions WHERE policy_number IS NOT NULL AND policy_number <> '' GROUP BY policy_number
"""

EXACT_DUPLICATE_SUBMISSIONS_SQL = """
SELECT submission_id, batch_id, line_no, count(*) AS copies FROM policy_submissions
GROUP BY submission_id, batch_id, line_no HAVING count(*) > 1
"""

POLICY_PLATE_CONFLICTS_SQL = f"""
SELECT policy_number, count(DISTINCT plate_number) AS plates, count(*) AS rows, min(plate_number) AS first_plate
FROM policy_submissions WHERE NOT {_FAIL} GROUP BY policy_number HAVING count(DISTINCT plate_number) >= 2
"""

DUPLICATE_POLICY_IN_BATCH_RULE_SQL = """
WITH ids AS (SELECT DISTINCT batch_id, submission_id, policy_number FROM policy_submissions
             WHERE policy_number IS NOT NULL AND policy_number <> ''),
n AS (SELECT batch_id, policy_number, count(*) AS n FROM ids GROUP BY 1, 2 HAVING count(*) > 1)
SELECT ids.batch_id, ids.submission_id, ids.policy_number, n.n - 1 AS others
FROM ids JOIN n USING (batch_id, policy_number)
"""

_WINNERS = f"""
WITH x AS (
  SELECT policy_number, count(*) AS accepted_rows,
         arg_max({{'sid': submission_id, 'et': event_time, 'da': driver_age, 'pl': plate_number, 'pr': premium,
                   'sd': start_date, 'ch': channel}}, (event_time, received_at, submission_id)) AS w
  FROM policy_submissions WHERE NOT {_FAIL} GROUP BY policy_number)
SELECT policy_number, accepted_rows, w.sid AS w_submission_id, w.et AS w_event_time, w.da AS w_driver_age,
       w.pl AS w_plate_number, w.pr AS w_premium, w.sd AS w_start_date, w.ch AS w_channel
FROM x
"""

_DIFF = (
    "w.w_driver_age IS DISTINCT FROM m.driver_age",
    "w.w_plate_number IS DISTINCT FROM m.plate_number",
    "w.w_premium IS DISTINCT FROM m.premium",
    "w.w_start_date IS DISTINCT FROM m.start_date",
    "w.w_channel IS DISTINCT FROM m.channel",
)
_CHANGE = f"""
CASE WHEN m.policy_number IS NULL THEN 'insert'
     WHEN w.w_event_time > m.updated_at AND ({' OR '.join(_DIFF)}) THEN 'update' ELSE 'unchanged' END
"""

MASTER_CHANGE_SET_SQL = f"""
WITH w AS ({_WINNERS})
SELECT w.policy_number, w.w_submission_id AS winner_submission_id, w.accepted_rows, {_CHANGE} AS change,
       CASE WHEN ({_CHANGE}) = 'update' THEN concat_ws(',',
            CASE WHEN {_DIFF[0]} THEN 'driver_age' END, CASE WHEN {_DIFF[1]} THEN 'plate_number' END,
            CASE WHEN {_DIFF[2]} THEN 'premium' END, CASE WHEN {_DIFF[3]} THEN 'start_date' END,
            CASE WHEN {_DIFF[4]} THEN 'channel' END) ELSE '' END AS changed_fields
FROM w LEFT JOIN policy_master m ON w.policy_number = m.policy_number
"""

POLICY_MASTER_UPSERT_SQL = f"""
WITH w AS ({_WINNERS}),
j AS (SELECT w.*, m.*, CASE WHEN w.policy_number IS NULL THEN 'unchanged' ELSE {_CHANGE} END AS change,
             coalesce(w.policy_number, m.policy_number) AS key
      FROM w FULL OUTER JOIN policy_master m ON w.policy_number = m.policy_number)
SELECT key AS policy_number,
  CASE WHEN change IN ('insert', 'update') THEN w_driver_age ELSE driver_age END AS driver_age,
  CASE WHEN change IN ('insert', 'update') THEN w_plate_number ELSE plate_number END AS plate_number,
  CASE WHEN change IN ('insert', 'update') THEN w_premium ELSE premium END AS premium,
  CASE WHEN change IN ('insert', 'update') THEN w_start_date ELSE start_date END AS start_date,
  CASE WHEN change IN ('insert', 'update') THEN w_channel ELSE channel END AS channel,
  CASE WHEN change = 'insert' THEN 1 WHEN change = 'update' THEN version + 1 ELSE version END AS version,
  CASE WHEN change IN ('insert', 'update') THEN w_event_time ELSE updated_at END AS updated_at,
  CASE WHEN change = 'insert' THEN true ELSE is_active END AS is_active
FROM j
"""

POLICY_HISTORY_VERSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (submission_id) policy_number, event_time, received_at, submission_id,
                  driver_age, plate_number, premium
           FROM policy_submissions WHERE NOT {_FAIL}),
o AS (SELECT *, lag(driver_age) OVER w AS pa, lag(plate_number) OVER w AS pq, lag(premium) OVER w AS pp,
             row_number() OVER w AS rn
      FROM a WINDOW w AS (PARTITION BY policy_number ORDER BY event_time, received_at, submission_id)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR driver_age IS DISTINCT FROM pa OR plate_number IS DISTINCT FROM pq
                          OR premium IS DISTINCT FROM pp THEN 1 ELSE 0 END)
                 OVER (PARTITION BY policy_number ORDER BY event_time, received_at, submission_id
                       ROWS UNBOUNDED PRECEDING) AS version
      FROM o),
v AS (SELECT policy_number, CAST(version AS INTEGER) AS version,
             arg_min({{'et': event_time, 'da': driver_age, 'pl': plate_number, 'pr': premium}},
                     (event_time, received_at, submission_id)) AS f, count(*) AS rows
      FROM s GROUP BY 1, 2)
SELECT policy_number, version, f.et AS valid_from,
       lead(f.et) OVER (PARTITION BY policy_number ORDER BY version) AS valid_to,
       f.da AS driver_age, f.pl AS plate_number, f.pr AS premium, rows
FROM v
"""

FREQUENT_POLICY_NUMBERS_SQL = """
WITH n AS (SELECT count(*) AS n FROM policy_submissions)
SELECT policy_number, count(*) / (SELECT n FROM n) AS share FROM policy_submissions
WHERE policy_number <> '' GROUP BY policy_number HAVING count(*) / (SELECT n FROM n) >= 0.01
"""

REVALIDATE_QUARANTINE_SQL = f"""
SELECT quarantine_id, CASE WHEN {_FAIL} THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN {_FAIL} THEN {_ERRORS} END AS validation_errors,
       CAST(coalesce(len(validation_errors), 0) AS INTEGER) AS previous_error_count
FROM quarantined_policies
"""

INCREMENTAL_BATCH_INTAKE_SQL = f"""
SELECT batch_id, max(received_at) AS received_at, count(*) AS rows,
       count(*) - CAST(count_if({_FAIL}) AS BIGINT) AS accepted_rows, CAST(count_if({_FAIL}) AS BIGINT) AS rejected_rows
FROM policy_submissions GROUP BY batch_id
"""

RESTART_UNCOMMITTED_BATCHES_SQL = f"""
WITH l AS ({_LATEST_RUN}),
t AS (SELECT batch_id, count(*) AS n FROM policy_submissions GROUP BY batch_id),
p AS (SELECT batch_id, count(*) AS n FROM policy_lines WHERE NOT regexp_matches(line, '^\\s*$') GROUP BY batch_id)
SELECT b.batch_id, l.last_status, coalesce(l.attempts, 0) AS attempts,
       CASE WHEN b.source_name = 'policy_records' THEN coalesce(t.n, 0)
            WHEN b.source_name = 'policy_inputs' THEN coalesce(p.n, 0) ELSE 0 END AS rows
FROM intake_batches b LEFT JOIN l USING (batch_id) LEFT JOIN t USING (batch_id) LEFT JOIN p USING (batch_id)
WHERE l.last_status IS NULL OR l.last_status <> 'committed'
"""

_LINE_OBJECT = "coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)"

SCAN_CORRUPT_LINES_SQL = f"""
SELECT batch_id, line_no, line FROM policy_lines
WHERE NOT regexp_matches(line, '^\\s*$') AND NOT {_LINE_OBJECT}
"""

STREAMING_POLICY_INTAKE_SQL = f"""
SELECT submission_id, batch_id, line_no, CASE WHEN {_FAIL} THEN 'rejected' ELSE 'accepted' END AS outcome,
       CAST({_FP} AS INTEGER) + CAST({_FQ} AS INTEGER) + CAST({_FA} AS INTEGER) AS error_count
FROM policy_submissions
"""

STREAMING_DEDUPE_SUBMISSIONS_SQL = """
SELECT DISTINCT submission_id, batch_id, line_no, policy_number, event_time FROM policy_submissions
"""

STREAMING_BATCH_AUDIT_SQL = f"""
SELECT batch_id, count(*) AS rows, count(*) - CAST(count_if({_FAIL}) AS BIGINT) AS accepted_rows,
       CAST(count_if({_FAIL}) AS BIGINT) AS rejected_rows,
       CAST(sum(CAST({_FP} AS INTEGER) + CAST({_FQ} AS INTEGER) + CAST({_FA} AS INTEGER)) AS BIGINT) AS errors
FROM policy_submissions GROUP BY batch_id
"""

QUARANTINE_AGING_SQL = f"""
SELECT batch_id, count(*) AS quarantined_rows,
       CAST(count_if(corrected_at IS NOT NULL) AS BIGINT) AS corrected_rows,
       CAST(count_if(corrected_at IS NOT NULL AND {_FAIL}) AS BIGINT) AS corrected_still_failing,
       CAST(count_if(corrected_at IS NULL) AS BIGINT) AS never_corrected,
       CAST(count_if(coalesce(len(validation_errors), 0) > 0 AND NOT {_FAIL}) AS BIGINT) AS stale_errors,
       min(ingestion_dt) AS oldest_ingestion_dt
FROM quarantined_policies GROUP BY batch_id
"""

BROKER_WEEKLY_QUALITY_SQL = f"""
WITH s AS (SELECT s.*, b.broker_id FROM policy_submissions s LEFT JOIN intake_batches b USING (batch_id)),
p AS (SELECT s.batch_id, any_value(broker_id) AS broker_id, count(*) AS rows,
             CAST(count_if({_FAIL}) AS BIGINT) AS rejected_rows, min(received_at) AS received_at,
             CAST(count_if({_FP}) AS BIGINT) AS fp, CAST(count_if({_FQ}) AS BIGINT) AS fq,
             CAST(count_if({_FA}) AS BIGINT) AS fa
      FROM s GROUP BY s.batch_id),
w AS (SELECT broker_id, CAST(date_trunc('week', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS week_start,
             CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rejected_rows) AS BIGINT) AS rejected_rows,
             sum(fp) AS fp, sum(fq) AS fq, sum(fa) AS fa
      FROM p GROUP BY 1, 2)
SELECT broker_id, week_start, rows, rejected_rows, rejected_rows / rows AS reject_rate,
       CASE WHEN greatest(fp, fq, fa) = 0 THEN NULL
            WHEN fa = greatest(fp, fq, fa) THEN 'driver_age'
            WHEN fq = greatest(fp, fq, fa) THEN 'plate_number'
            ELSE 'policy_number' END AS top_error_field
FROM w
"""

PLATES_SHARED_ACROSS_POLICIES_SQL = """
SELECT plate_number, count(DISTINCT policy_number) AS policies, min(policy_number) AS first_policy
FROM policy_master WHERE is_active AND plate_number IS NOT NULL AND trim(plate_number, ' ') <> ''
GROUP BY plate_number HAVING count(DISTINCT policy_number) >= 2
"""

BATCH_SLA_BREACHES_SQL = """
WITH c AS (SELECT batch_id, min({'f': finished_at, 'a': attempt}) AS c FROM ingest_runs
           WHERE lower(status) = 'committed' AND finished_at IS NOT NULL GROUP BY batch_id)
SELECT b.batch_id, b.broker_id, b.received_at,
       (epoch_us(c.c.f) - epoch_us(b.received_at)) / 3600000000.0 AS latency_hours, c.c.a AS attempts
FROM intake_batches b JOIN c USING (batch_id)
WHERE (epoch_us(c.c.f) - epoch_us(b.received_at)) / 3600000000.0 > 24
"""

CHANNEL_VARIANTS_SQL = """
WITH r AS (SELECT channel, count(*) AS n FROM policy_submissions GROUP BY channel)
SELECT lower(trim(channel, ' ')) AS channel_key, count(*) AS spellings,
       CAST(sum(CASE WHEN channel IS DISTINCT FROM lower(trim(channel, ' ')) THEN n ELSE 0 END) AS BIGINT)
           AS nonstandard_rows,
       CAST(sum(n) AS BIGINT) AS rows
FROM r GROUP BY 1
"""

POLICY_NUMBER_ANOMALIES_SQL = """
SELECT batch_id, count(*) AS rows,
       CAST(count_if(policy_number IS NULL) AS BIGINT) AS null_values,
       CAST(count_if(policy_number = '') AS BIGINT) AS empty_values,
       CAST(count_if(policy_number <> '' AND trim(policy_number, ' ') <> policy_number) AS BIGINT) AS padded_values,
       CAST(count_if(policy_number <> upper(policy_number)) AS BIGINT) AS lower_case_values,
       CAST(count_if(lower(trim(policy_number, ' ')) = 'null') AS BIGINT) AS null_text_values
FROM policy_submissions GROUP BY batch_id
"""

# Typed records and non-blank lines in one form.  A line's driver_age is an unquoted whole number of 64 bits.
_BOTH_FEEDS = r"""
l AS (SELECT p.batch_id, line_no, line, received_at, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS obj
      FROM policy_lines p JOIN intake_batches USING (batch_id) WHERE NOT regexp_matches(line, '^\s*$')),
feeds AS (
  SELECT 'policy_records' AS source_name, batch_id, line_no, submission_id, policy_number, driver_age, plate_number, premium, start_date, channel,
         event_time AS recorded_at FROM policy_submissions
  UNION ALL
  SELECT 'policy_inputs', batch_id, line_no, NULL, CASE WHEN obj THEN json_extract_string(line, '$.policy_number') END,
         CASE WHEN obj AND json_type(line, '$.driver_age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.driver_age') AS BIGINT) END,
         CASE WHEN obj THEN json_extract_string(line, '$.plate_number') END, NULL, NULL, NULL, received_at FROM l)
"""

NIGHTLY_INTAKE_CYCLE_SQL = f"""
WITH {_BOTH_FEEDS},
f AS (SELECT *, {_FAIL} AS bad FROM feeds WHERE batch_id IN (SELECT batch_id FROM intake_batches)
      AND batch_id NOT IN (SELECT batch_id FROM ingest_runs WHERE lower(status) = 'committed')),
w AS (SELECT *, row_number() OVER (PARTITION BY bad, policy_number ORDER BY recorded_at DESC, batch_id DESC, line_no DESC, submission_id DESC) AS place FROM f)
SELECT source_name, batch_id, line_no, w.policy_number,
       CASE WHEN bad THEN 'quarantined' WHEN place > 1 THEN 'unused' WHEN m.policy_number IS NULL THEN 'inserted'
            WHEN recorded_at > updated_at AND (w.driver_age IS DISTINCT FROM m.driver_age OR w.plate_number IS DISTINCT FROM m.plate_number
              OR source_name = 'policy_records' AND (w.premium IS DISTINCT FROM m.premium OR w.start_date IS DISTINCT FROM m.start_date
                OR w.channel IS DISTINCT FROM m.channel)) THEN 'updated' ELSE 'unused' END AS fate
FROM w LEFT JOIN policy_master m USING (policy_number)
"""

REJECTED_RECORD_RESOLUTION_SQL = f"""
WITH s AS (SELECT DISTINCT submission_id, batch_id, policy_number, plate_number, received_at, {_FAIL} AS bad FROM policy_submissions),
a AS (SELECT DISTINCT policy_number, plate_number, received_at, submission_id FROM s WHERE NOT bad),
found AS (SELECT r.submission_id, min({{'at': a.received_at, 'id': a.submission_id}}) AS x
          FROM s r JOIN a ON r.policy_number = a.policy_number AND a.received_at > r.received_at
            AND (coalesce(r.plate_number, '') = '' OR r.plate_number = a.plate_number)
          WHERE r.bad GROUP BY r.submission_id)
SELECT submission_id, batch_id, policy_number, x.id AS resolved_by, (epoch_us(x.at) - epoch_us(received_at)) / 3600000000.0 AS hours_to_resolve
FROM s LEFT JOIN found USING (submission_id) WHERE bad
"""

_NEWEST = "arg_max({a}, {{'t': recorded_at, 's': source, 'a': a, 'b': b}}) FILTER ({known}) AS {a}"
CONSOLIDATED_POLICY_REGISTER_SQL = f"""
WITH {_BOTH_FEEDS},
c AS (SELECT *, if(source_name = 'policy_inputs', 1, 2) AS source, if(source_name = 'policy_inputs', batch_id, submission_id) AS a,
             if(source_name = 'policy_inputs', line_no, 0) AS b FROM feeds WHERE NOT {_FAIL}
      UNION ALL BY NAME
      SELECT policy_number, driver_age, plate_number, premium, start_date, channel, updated_at AS recorded_at, 0 AS source, 0 AS a, 0 AS b FROM policy_master),
n AS (SELECT * REPLACE (upper(regexp_replace(policy_number, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS policy_number) FROM c)
SELECT policy_number, {", ".join(_NEWEST.format(a=x, known=f"{x} IS NOT NULL" + " AND NOT isnan(premium)" * (x == "premium")) for x in ("driver_age", "plate_number", "premium", "start_date", "channel"))},
       max(recorded_at) AS updated_at,
       concat_ws(',', if(bool_or(source = 2), 'records', NULL), if(bool_or(source = 1), 'lines', NULL), if(bool_or(source = 0), 'master', NULL)) AS sources
FROM n WHERE policy_number NOT IN ('', 'NULL') GROUP BY policy_number
"""

BROKER_RETURN_FILES_SQL = f"""
WITH o AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS obj FROM policy_lines
           WHERE NOT regexp_matches(line, '^\\s*$')),
r AS (SELECT 'policy_records' AS source_name, batch_id, line_no, NULL AS line, policy_number, plate_number, CAST(driver_age AS VARCHAR) AS driver_age FROM policy_submissions
      UNION ALL
      SELECT 'policy_inputs', batch_id, line_no, line, CASE WHEN obj THEN json_extract_string(line, '$.policy_number') END,
             CASE WHEN obj THEN json_extract_string(line, '$.plate_number') END, CASE WHEN obj THEN json_extract_string(line, '$.driver_age') END FROM o)
SELECT broker_id, coalesce(broker_id IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL), false) AS deliverable,
       r.source_name, batch_id, line_no, policy_number, line,
       concat_ws('; ', if({_FP}, 'policy_number is empty', NULL), if({_FQ}, 'plate_number is empty', NULL), if({_FA}, 'driver_age is null', NULL)) AS reasons
FROM r LEFT JOIN intake_batches USING (batch_id) WHERE {_FAIL}
"""

MASTER_ROLLBACK_SQL = f"""
WITH ok AS (SELECT *, batch_id IN (SELECT batch_id FROM intake_batches JOIN brokers USING (broker_id) WHERE active) AS allowed FROM policy_submissions WHERE NOT {_FAIL}),
w AS (SELECT * FROM (SELECT 'before' AS side, * FROM ok UNION ALL SELECT 'after', * FROM ok WHERE allowed)
      QUALIFY row_number() OVER (PARTITION BY side, policy_number ORDER BY event_time DESC, received_at DESC, submission_id DESC) = 1),
m AS (SELECT side, p.* FROM policy_master p, (VALUES ('before'), ('after')) t(side)),
x AS (SELECT side, policy_number, CASE WHEN m.version IS NULL OR w.event_time > m.updated_at AND (
               w.driver_age IS DISTINCT FROM m.driver_age OR w.plate_number IS DISTINCT FROM m.plate_number OR w.premium IS DISTINCT FROM m.premium
               OR w.start_date IS DISTINCT FROM m.start_date OR w.channel IS DISTINCT FROM m.channel)
        THEN {{'age': w.driver_age, 'plate': w.plate_number, 'premium': w.premium, 'start': w.start_date, 'channel': w.channel, 'at': w.event_time}}
        ELSE {{'age': m.driver_age, 'plate': m.plate_number, 'premium': m.premium, 'start': m.start_date, 'channel': m.channel, 'at': m.updated_at}} END AS v
      FROM w FULL JOIN m USING (side, policy_number))
SELECT policy_number, if(n.v IS NULL, 'removed', 'restored') AS action, n.v.age AS driver_age, n.v.plate AS plate_number, n.v.premium AS premium,
       n.v.start AS start_date, n.v.channel AS channel, n.v.at AS updated_at
FROM (FROM x WHERE side = 'before') o FULL JOIN (FROM x WHERE side = 'after') n USING (policy_number) WHERE o.v IS DISTINCT FROM n.v
"""

REJECTED_RECORD_REPAIR_SQL = f"""
WITH pairs AS (SELECT policy_number, plate_number FROM policy_submissions WHERE NOT {_FAIL}
               UNION SELECT policy_number, plate_number FROM policy_master WHERE NOT {_FP} AND NOT {_FQ}),
plates AS (SELECT policy_number, min(plate_number) AS only_plate FROM pairs GROUP BY 1 HAVING count(DISTINCT plate_number) = 1),
policies AS (SELECT plate_number, min(policy_number) AS only_policy FROM pairs GROUP BY 1 HAVING count(DISTINCT policy_number) = 1),
r AS (SELECT submission_id, batch_id, line_no, driver_age, if(s.policy_number IS NULL OR s.policy_number = '', coalesce(only_policy, s.policy_number), s.policy_number) AS policy_number,
             if(s.plate_number IS NULL OR s.plate_number = '', coalesce(only_plate, s.plate_number), s.plate_number) AS plate_number,
             (s.policy_number IS NULL OR s.policy_number = '') AND only_policy IS NOT NULL AS p, (s.plate_number IS NULL OR s.plate_number = '') AND only_plate IS NOT NULL AS q
      FROM (SELECT * FROM policy_submissions WHERE {_FAIL}) s LEFT JOIN plates USING (policy_number) LEFT JOIN policies ON s.plate_number = policies.plate_number),
a AS (SELECT r.* REPLACE (coalesce(r.driver_age, m.driver_age) AS driver_age), r.driver_age IS NULL AND m.driver_age IS NOT NULL AS g
      FROM r LEFT JOIN policy_master m ON r.policy_number = m.policy_number)
SELECT submission_id, batch_id, line_no, policy_number, driver_age, plate_number,
       concat_ws(',', if(p, 'policy_number', NULL), if(q, 'plate_number', NULL), if(g, 'driver_age', NULL)) AS filled,
       if({_FAIL}, 'open', 'repaired') AS outcome
FROM a
"""

WEEKLY_VALUE_DRIFT_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week, driver_age, premium, vehicle, channel
  FROM policy_submissions),
v AS (
  SELECT 'driver_age' AS field, week, CAST(driver_age AS DOUBLE) AS x, NULL AS t FROM r
  UNION ALL SELECT 'premium', week, premium, NULL FROM r
  UNION ALL SELECT 'vehicle.year', week, CAST(vehicle.year AS DOUBLE), NULL FROM r
  UNION ALL SELECT 'channel', week, NULL, channel FROM r
  UNION ALL SELECT 'vehicle.make', week, NULL, vehicle.make FROM r),
c AS (SELECT field, week, x, t, count(*) AS n FROM v WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
w AS (
  SELECT field, week, sum(n) AS total, lag(week) OVER f AS previous_week, lag(sum(n)) OVER f AS previous_total
  FROM c GROUP BY field, week WINDOW f AS (PARTITION BY field ORDER BY week)),
p AS (
  SELECT w.field, w.week, c.x, c.t, c.n / w.total AS share FROM w JOIN c USING (field, week) WHERE previous_week IS NOT NULL
  UNION ALL
  SELECT w.field, w.week, c.x, c.t, -c.n / w.previous_total FROM w JOIN c ON c.field = w.field AND c.week = w.previous_week),
s AS (SELECT field, week, x, t, sum(share) AS moved FROM p GROUP BY ALL),
u AS (SELECT field, week, x, moved, sum(moved) OVER (PARTITION BY field, week, x IS NULL ORDER BY x) AS upto FROM s),
d AS (
  SELECT field, week, CASE WHEN max(x) IS NULL THEN sum(abs(moved)) / 2 ELSE max(abs(upto)) END AS distance
  FROM u GROUP BY field, week)
SELECT field, week, CAST(total AS BIGINT) AS value_count, previous_week, round(distance, 15) AS distance
FROM w LEFT JOIN d USING (field, week)
"""

BROKER_SILENCE_SQL = """
WITH g AS (
  SELECT broker_id, received_at,
         epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY broker_id ORDER BY received_at) AS gap
  FROM intake_batches),
b AS (
  SELECT broker_id, count(*) AS batches, max(received_at) AS last_received_at, median(gap) / 86400000000.0 AS usual
  FROM g GROUP BY broker_id),
s AS (
  SELECT *, ((SELECT max(epoch_us(received_at)) FROM intake_batches) - epoch_us(last_received_at)) / 86400000000.0 AS silent
  FROM b)
SELECT broker_id, broker_code, coalesce(batches, 0) AS batches, last_received_at, silent AS silent_days,
       usual AS usual_gap_days, CASE WHEN usual > 0 THEN silent / usual END AS silence_ratio
FROM brokers LEFT JOIN s USING (broker_id) WHERE active
"""

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _compared(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^" + _SPACE + "|" + _SPACE + "$', '', 'g')"
    return f"translate({trimmed}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


POLICY_ERASURE_SQL = """
WITH q AS (SELECT DISTINCT {number} AS p FROM policy_master WHERE NOT is_active AND {number} <> ''),
m AS (SELECT {number} AS p, count(*) AS n FROM policy_master GROUP BY 1),
s AS (SELECT {number} AS p, count(*) AS n FROM policy_submissions GROUP BY 1),
k AS (SELECT {number} AS p, count(*) AS n FROM quarantined_policies GROUP BY 1),
l AS (
  SELECT translate(line, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line,
         {stated} AS p
  FROM (SELECT line, CASE WHEN json_valid(line) THEN json_extract_string(line, '$.policy_number') END AS stated FROM policy_lines)),
f AS (
  SELECT q.p, count(*) AS n FROM q JOIN l
  ON l.p = q.p OR (contains(line, q.p) AND regexp_matches(line, '(^|[^A-Z0-9])' || regexp_escape(q.p) || '($|[^A-Z0-9])'))
  GROUP BY q.p)
SELECT p AS policy_number, coalesce(m.n, 0) AS master_rows, coalesce(s.n, 0) AS submission_rows,
       coalesce(f.n, 0) AS line_rows, coalesce(k.n, 0) AS quarantine_rows
FROM q LEFT JOIN m USING (p) LEFT JOIN s USING (p) LEFT JOIN f USING (p) LEFT JOIN k USING (p)
""".replace("{number}", _compared("policy_number")).replace("{stated}", _compared("stated"))

# the extract without its tokens
EXTRACT_VALUES_SQL = f"""
WITH a AS (
  SELECT DISTINCT submission_id, policy_number, CAST(floor(driver_age / 10) * 10 AS BIGINT) AS age_from,
         CASE WHEN isfinite(premium) THEN floor(premium / 500) * 500 ELSE premium END AS premium_from, vehicle.make AS make,
         CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS event_month
  FROM policy_submissions WHERE NOT {_FAIL}),
g AS (
  SELECT age_from, premium_from, make, event_month, count(*) AS n FROM a
  GROUP BY ALL HAVING count(DISTINCT policy_number) >= 5)
SELECT age_from, premium_from, make, event_month FROM g, range(n)
"""

QUERIES: dict[str, str] = {
    "validate_errors": VALIDATE_ERRORS_SQL,
    "validate_accepted": VALIDATE_ACCEPTED_SQL,
    "validate_rejected": VALIDATE_REJECTED_SQL,
    "rule_not_null": RULE_NOT_NULL_SQL,
    "rule_not_empty": RULE_NOT_EMPTY_SQL,
    "rule_custom_param": RULE_CUSTOM_PARAM_SQL,
    "nested_field_validation": NESTED_FIELD_VALIDATION_SQL,
    "collection_field_validation": COLLECTION_FIELD_VALIDATION_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "audit_counts": AUDIT_COUNTS_SQL,
    "chained_validation_flow": CHAINED_VALIDATION_FLOW_SQL,
    "sink_single_file": SINK_SINGLE_FILE_SQL,
    "scan_formats": SCAN_FORMATS_SQL,
    "sink_formats": SINK_FORMATS_SQL,
    "sink_save_modes": SINK_SAVE_MODES_SQL,
    "sink_routing": SINK_ROUTING_SQL,
    "partitioned_accepted_by_day": PARTITIONED_ACCEPTED_BY_DAY_SQL,
    "rejection_reasons_summary": REJECTION_REASONS_SUMMARY_SQL,
    "rejection_rate_by_batch": REJECTION_RATE_BY_BATCH_SQL,
    "rejection_rate_by_broker": REJECTION_RATE_BY_BROKER_SQL,
    "top_rejecting_brokers": TOP_REJECTING_BROKERS_SQL,
    "batch_count_reconciliation": BATCH_COUNT_RECONCILIATION_SQL,
    "hourly_intake_volume": HOURLY_INTAKE_VOLUME_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "sliding_rejection_rate": SLIDING_REJECTION_RATE_SQL,
    "running_rejections_per_broker": RUNNING_REJECTIONS_PER_BROKER_SQL,
    "daily_error_trend": DAILY_ERROR_TREND_SQL,
    "batch_rejection_anomalies": BATCH_REJECTION_ANOMALIES_SQL,
    "broker_reference_check": BROKER_REFERENCE_CHECK_SQL,
    "broker_activity_sessions": BROKER_ACTIVITY_SESSIONS_SQL,
    "field_completeness_profile": FIELD_COMPLETENESS_PROFILE_SQL,
    "frequent_policy_numbers": FREQUENT_POLICY_NUMBERS_SQL,
    "revalidate_quarantine": REVALIDATE_QUARANTINE_SQL,
    "incremental_batch_intake": INCREMENTAL_BATCH_INTAKE_SQL,
    "restart_uncommitted_batches": RESTART_UNCOMMITTED_BATCHES_SQL,
    "quarantine_aging": QUARANTINE_AGING_SQL,
    "broker_weekly_quality": BROKER_WEEKLY_QUALITY_SQL,
    "channel_variants": CHANNEL_VARIANTS_SQL,
    "policy_number_anomalies": POLICY_NUMBER_ANOMALIES_SQL,
    "rejected_record_resolution": REJECTED_RECORD_RESOLUTION_SQL,
    "weekly_value_drift": WEEKLY_VALUE_DRIFT_SQL,
    "broker_silence": BROKER_SILENCE_SQL,
    "policy_erasure": POLICY_ERASURE_SQL,
    "rejected_record_repair": REJECTED_RECORD_REPAIR_SQL,
}


# Jobs whose output carries the run time (or an as-of time): the statements take
# it as the placeholder {stamp} ('yyyy-MM-dd HH:mm:ss', UTC) and are checked with
# a fixed run time.
STAMPED_ADD_FIELDS_SQL = """
SELECT submission_id, batch_id, line_no, '{stamp}' AS notes, '{stamp}' AS ingestion_dt FROM policy_submissions
"""

STAMPED_ADD_INGESTION_TIMESTAMP_SQL = f"""
SELECT submission_id, CASE WHEN {_FAIL} THEN 'ko' ELSE 'ok' END AS side, '{{stamp}}' AS ingestion_dt
FROM policy_submissions
"""

STAMPED_POLICY_INTAKE_RECORDS_SQL = f"""
SELECT submission_id, batch_id, line_no, policy_number, driver_age, plate_number,
       CASE WHEN {_FAIL} THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN {_FAIL} THEN {_ERRORS} END AS validation_errors, '{{stamp}}' AS ingestion_dt
FROM policy_submissions
"""

STAMPED_SINK_JSONL_SQL = f"""
SELECT submission_id, policy_number, driver_age, plate_number, '{{stamp}}' AS ingestion_dt
FROM policy_submissions WHERE NOT {_FAIL}
"""

STAMPED_QUARANTINE_RELEASE_SQL = f"""
SELECT quarantine_id, batch_id, policy_number, driver_age, plate_number, '{{stamp}}' AS released_dt
FROM quarantined_policies WHERE corrected_at IS NOT NULL AND NOT {_FAIL}
"""

STAMPED_REJECTED_POLICY_REASONS_SQL = """
WITH l AS (
  SELECT batch_id, line_no, line,
         coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS obj
  FROM policy_lines WHERE NOT regexp_matches(line, '^\\s*$')),
f AS (
  SELECT batch_id, line_no,
    CASE WHEN obj THEN json_extract_string(line, '$.policy_number') END AS policy_number,
    CASE WHEN obj THEN json_type(line, '$.driver_age') END AS age_type,
    CASE WHEN obj THEN json_extract_string(line, '$.plate_number') END AS plate_number
  FROM l),
g AS (
  SELECT *, (policy_number IS NULL OR policy_number = '') AS fp, (plate_number IS NULL OR plate_number = '') AS fq,
         (age_type IS NULL OR age_type = 'NULL') AS fa
  FROM f)
SELECT batch_id, line_no, policy_number, 0 AS pos, 'policy_number' AS field, 'notEmpty' AS rule,
       'policy_number is empty' AS message, '{stamp}' AS ingestion_dt FROM g WHERE fp
UNION ALL
SELECT batch_id, line_no, policy_number, CAST(fp AS INTEGER), 'plate_number', 'notEmpty', 'plate_number is empty',
       '{stamp}' FROM g WHERE fq
UNION ALL
SELECT batch_id, line_no, policy_number, CAST(fp AS INTEGER) + CAST(fq AS INTEGER), 'driver_age', 'notNull',
       'driver_age is null', '{stamp}' FROM g WHERE fa
"""

STAMPED_STALLED_RUNS_SQL = """
WITH x AS (SELECT batch_id, arg_max({'r': run_id, 'a': attempt, 's': lower(status), 'b': started_at, 'f': finished_at},
                                    attempt) AS l
           FROM ingest_runs GROUP BY batch_id)
SELECT l.r AS run_id, batch_id, l.a AS attempt, l.b AS started_at,
       (epoch_us(TIMESTAMPTZ '{stamp}+00') - epoch_us(l.b)) / 3600000000.0 AS hours_open
FROM x WHERE l.s = 'started' AND l.f IS NULL
  AND epoch_us(l.b) < epoch_us(TIMESTAMPTZ '{stamp}+00') - 6 * 3600000000
"""

STAMPED: dict[str, str] = {
    "add_fields": STAMPED_ADD_FIELDS_SQL,
    "add_ingestion_timestamp": STAMPED_ADD_INGESTION_TIMESTAMP_SQL,
    "policy_intake_records": STAMPED_POLICY_INTAKE_RECORDS_SQL,
    "sink_jsonl": STAMPED_SINK_JSONL_SQL,
    "quarantine_release": STAMPED_QUARANTINE_RELEASE_SQL,
}
