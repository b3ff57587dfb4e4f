-- DuckDB counterparts of the column functions, for the SQL definitions.

CREATE MACRO stripped(cell) AS
    regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g');

CREATE MACRO cleaned(cell) AS
    CASE WHEN cell NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN stripped(cell) END;

-- DuckDB has no NFKD. This covers accents and the compatibility letters of Latin-1.
CREATE MACRO folded(cell) AS
    regexp_replace(
        translate(strip_accents(upper(stripped(cell))), 'ªº¹²³' || chr(160), 'ao123 '),
        '[^\x00-\x7f]', '', 'g');

CREATE MACRO plain_number(cell) AS
    CASE WHEN regexp_full_match(stripped(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(stripped(cell) AS DOUBLE))
    THEN TRY_CAST(stripped(cell) AS DOUBLE) + 0.0 END;

CREATE MACRO whole_number(cell) AS
    CASE WHEN plain_number(cell) % 1 = 0 THEN TRY_CAST(plain_number(cell) AS BIGINT) END;

CREATE MACRO grouped_number(cell) AS
    plain_number(translate(cell, ',.', '.'));

CREATE MACRO measure_number(cell) AS
    plain_number(replace(cell, ',', '.'));

CREATE MACRO slashed_date(cell) AS
    CASE WHEN regexp_full_match(stripped(cell), '\d{4}/\d\d?/\d\d?')
    THEN TRY_CAST(replace(stripped(cell), '/', '-') AS DATE) END;

CREATE MACRO dashed_date(cell) AS
    CASE WHEN regexp_full_match(stripped(cell), '\d{4}-\d\d-\d\d')
    THEN TRY_CAST(stripped(cell) AS DATE) END;

CREATE MACRO time_of_day(cell) AS
    CASE WHEN regexp_full_match(stripped(cell), '([01]\d|2[0-3])(00 UTC|:00)')
    THEN to_hours(TRY_CAST(left(stripped(cell), 2) AS INTEGER)) END;
