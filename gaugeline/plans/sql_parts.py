"""Shared DuckDB SQL fragments for building the queries' equivalent SQL statements."""


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _parse_float(text: str) -> str:
    float_pattern = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    return rf"try_cast(regexp_extract({text}, '^[\x00-\x20]*({float_pattern})[\x00-\x20]*$', 1) AS DOUBLE)"


def parsed_lines(source: str) -> str:
    """Return SQL that parses each ``line`` of ``source`` into ``id``, ``ts``, ``temperature`` and ``error``."""
    return f"""(
        SELECT * EXCLUDE (f), f[1] AS id, {_parse_integer("f[2]")} AS ts, {_parse_float("f[3]")} AS temperature,
            CASE WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN temperature IS NULL THEN 'bad_temperature' END AS error
        FROM (SELECT *, string_split(line, ',') AS f FROM {source}))"""


def csv_records(source: str) -> str:
    """Return SQL that parses each ``line`` of ``source`` as a CSV record and adds the validity flag ``ok``."""
    field_pattern = '("(?:[^"]|"")*"|[^",][^,]*|)'
    record_pattern = f"^{field_pattern},{field_pattern},{field_pattern}$"
    return f"""(
        SELECT * EXCLUDE (f), f[1] AS id, {_parse_integer("f[2]")} AS ts, {_parse_float("f[3]")} AS temperature,
            regexp_matches(line, '{record_pattern}')
                AND (f[2] IS NULL OR ts IS NOT NULL) AND (f[3] IS NULL OR temperature IS NOT NULL) AS ok
        FROM (
            SELECT *, [
                nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
                FOR raw IN [{", ".join(f"regexp_extract(line, '{record_pattern}', {n})" for n in (1, 2, 3))}]] AS f
            FROM {source}))"""


def format_double(value: str) -> str:
    """Return SQL that formats a double as its shortest decimal, in scientific notation outside [0.001, 10^7)."""
    digits = (
        rf"trim(replace(regexp_extract({value}::VARCHAR, '[0-9.]+'), '.', ''), '0')"
    )
    exponent = f"regexp_extract(printf('%.14e', {value}), 'e(.*)', 1)::INT"
    return f"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || left({digits}, 1) || '.'
            || coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || {exponent} END"""


def quote_csv_field(text: str, needs_quotes: str = r'^$|[,"\r\n]') -> str:
    """Return SQL that formats ``text`` as a CSV field, quoted only if it matches the ``needs_quotes`` regex."""
    quoted = f"""'"' || replace({text}, '"', '""') || '"' """
    return f"CASE WHEN regexp_matches({text}, '{needs_quotes}') THEN {quoted} ELSE {text} END"


def utf16_length(text: str) -> str:
    return rf"(length({text}) + len(regexp_extract_all({text}, '[\x{{10000}}-\x{{10FFFF}}]')))::INT"


def words(source: str, text: str, separator: str) -> str:
    """Return SQL that explodes ``text`` in ``source`` into one row per ``word``, with ``word_no`` and ``length``."""
    return f"""(
        SELECT *, {utf16_length("word")} AS length
        FROM (
            SELECT *, unnest(pieces) AS word, generate_subscripts(pieces, 1)::INT AS word_no
            FROM (SELECT *, regexp_split_to_array({text}, '{separator}') AS pieces FROM {source}))
        WHERE {text} = '' OR array_to_string(pieces[word_no:], '') != '')"""


def with_hash_code(source: str) -> str:
    """Return SQL that adds ``hash_code``, the hash of the id scaled by 1.23, to ``source``."""
    return f"""(
        SELECT *, CASE WHEN id IS NOT NULL THEN greatest(-2147483648, least(2147483647,
            trunc(if(code < 2147483648, code, code - 4294967296) * 1.23::DOUBLE)))::INT END AS hash_code
        FROM (
            SELECT *, list_reduce(
                flatten([if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + p % 1024])
                    FOR p IN [unicode(id[i])::BIGINT FOR i IN range(1, length(id) + 1)]]),
                lambda code, unit: (31 * code + unit) % 4294967296, 0::BIGINT) AS code
            FROM {source}))"""


def explode_hopping_windows(source: str) -> str:
    """Return SQL that emits each row once per hopping window [4k, 4k + 10) containing it, with its ``hop_end``."""
    return (
        f"(SELECT *, unnest(range(ts // 4 * 4 + 10, ts, -4)) AS hop_end FROM {source})"
    )


def first_delivery_above(seconds: str, readings: str | None = None) -> str:
    """Return SQL for the first delivery in the timestamped ``readings`` with an event time after ``seconds``."""
    max_ts_per_delivery = f"SELECT delivery AS number, max(ts) AS newest FROM {readings or TIMED_READINGS} GROUP BY delivery"
    return f"(SELECT min(number) FROM ({max_ts_per_delivery}) WHERE newest > {seconds})"


def with_delivery_watermark(readings: str) -> str:
    """Return SQL that adds the watermark in effect at the start of each delivery to the timestamped ``readings``.

    The initial watermark is a sentinel below any valid event time.
    """
    return f"""(
        SELECT * FROM {readings} JOIN (
            SELECT delivery, coalesce(
                max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1,
                -1000) AS watermark
            FROM {readings} GROUP BY delivery) USING (delivery))"""


def moving_averages(source: str) -> str:
    return f"""
        SELECT seq, id, {epoch_to_timestamp("ts")} AS ts, count(id) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
        FROM {source} WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS 2 PRECEDING)"""


def replacement_messages(
    results: str, columns: str, per_key: int = 1, place: str = "1"
) -> str:
    """Return SQL for the changelog of ``results``, which has ``per_key`` rows for the ``n``-th reading of each id."""
    return f"""
        WITH results AS (SELECT *, lead(seq) OVER (PARTITION BY id, {place} ORDER BY n) AS next FROM {results})
        SELECT id, (2 * n - 2) * {per_key} + {place} AS change_seq, seq, true AS is_add, {columns} FROM results
        UNION ALL
        SELECT id, (2 * n - 1) * {per_key} + {place}, next, false, {columns} FROM results WHERE next IS NOT NULL"""


def count_messages(source: str) -> str:
    counts = f"""(
        SELECT id, seq, count(*) OVER w AS n, count(id) OVER w AS cnt FROM {source}
        WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY id IS NOT NULL OR n = 1)"""
    return replacement_messages(counts, "cnt")


def average_messages(source: str) -> str:
    averages = f"""(
        SELECT id, seq, count(*) OVER w AS n, avg(temperature) OVER w AS avg_temperature FROM {source}
        WINDOW w AS (PARTITION BY id ORDER BY seq))"""
    return replacement_messages(averages, "avg_temperature")


def top_two_messages(source: str) -> str:
    ranks = f"""(
        SELECT id, seq, n, coalesce(best[rank], {UNFILLED}) AS temperature, rank
        FROM (
            SELECT *, count(*) OVER w AS n, max({RANKABLE}, 2) OVER w AS best, unnest([1, 2]) AS rank
            FROM {source} WINDOW w AS (PARTITION BY id ORDER BY seq)))"""
    return replacement_messages(ranks, "temperature, rank", per_key=2, place="rank")


HAS_TIME = "ts > 0 AND ts < 4294967296"
IS_MEASUREMENT = "id IS NOT NULL AND isfinite(temperature)"
RANKABLE = "CASE WHEN NOT isnan(temperature) AND temperature > '-inf'::DOUBLE THEN temperature END"
UNFILLED = "-1.7976931348623157e308"
TUMBLE_END = "(ts // 10 * 10 + 10)"
WINDOW_END = f"{epoch_to_timestamp(TUMBLE_END)} AS window_end"
SUMMARY = """count(*) AS cnt, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature"""

TIMED_READINGS = f"(SELECT * FROM sensor_readings WHERE {HAS_TIME})"
MEASUREMENTS = f"(SELECT * FROM sensor_readings WHERE {IS_MEASUREMENT})"
TIMED_MEASUREMENTS = f"(SELECT * FROM {TIMED_READINGS} WHERE {IS_MEASUREMENT})"

LINE_READINGS = f"(SELECT seq, id, ts, temperature FROM {parsed_lines('sensor_lines')} WHERE error IS NULL)"
TIMED_LINE_READINGS = f"(SELECT * FROM {LINE_READINGS} WHERE {HAS_TIME})"
DECODED_MESSAGES = csv_records(
    "(SELECT *, try(decode(payload)) AS line FROM sensor_messages)"
)
MESSAGE_READINGS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE ok)"

FILE_LINES = r"""(
    SELECT file_id, line_no, regexp_replace(raw, '\r$', '') AS line
    FROM (
        SELECT file_id, len(pieces) AS last_no, unnest(pieces) AS raw, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT file_id, string_split(body, chr(10)) AS pieces FROM sensor_files))
    WHERE line_no < last_no OR raw != '')"""

WATERMARKED_READINGS = with_delivery_watermark(TIMED_READINGS)
