WITH v AS (
    SELECT row_key, stamp,
           CASE WHEN octet_length(stamp) = 8 THEN ('0x' || hex(stamp))::UBIGINT::HUGEINT END AS u
    FROM expiry_marks
)
SELECT row_key, stamp,
       coalesce(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END >= 1767196800000, false) AS expires
FROM v
