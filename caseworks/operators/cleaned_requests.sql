-- Cleaned request table over raw_requests and the lookup tables, in plain SQL
-- (DuckDB dialect). Used by the tests as an independent statement of the
-- cleaning rules; metric statements build on it as the CTE "requests".
WITH firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(case_summary, ''), coalesce(case_status, ''),
            coalesce(case_source, ''), coalesce(agency, ''), coalesce(case_created_dttm, ''),
            coalesce(case_closed_dttm, ''), coalesce(case_created_date, ''),
            coalesce(case_closed_date, ''), coalesce(first_call_resolution, ''),
            coalesce(latitude, ''), coalesce(longitude, ''), coalesce(incident_address_1, ''),
            coalesce(incident_address_2, ''), coalesce(incident_intersection_1, ''),
            coalesce(incident_intersection_2, ''), coalesce(incident_zip_code, ''),
            coalesce(customer_zip_code, ''), coalesce(council_district, ''),
            coalesce(police_district, ''), coalesce(division, ''), coalesce(major_area, ''),
            coalesce("type", ''), coalesce(topic, ''), coalesce(neighborhood, '')
        ORDER BY file_year, row_pos) AS copy_no
    FROM raw_requests
),
txt AS (
    SELECT file_year, row_pos,
        nullif(trim(regexp_replace(case_summary, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS case_summary,
        nullif(trim(regexp_replace(case_status, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS case_status,
        nullif(trim(regexp_replace(case_source, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS case_source,
        nullif(trim(regexp_replace(agency, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS agency,
        nullif(trim(regexp_replace(case_created_dttm, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS created_text,
        nullif(trim(regexp_replace(case_closed_dttm, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS closed_text,
        nullif(trim(regexp_replace(first_call_resolution, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS fcr_text,
        nullif(trim(regexp_replace(latitude, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS lat_text,
        nullif(trim(regexp_replace(longitude, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS lon_text,
        nullif(trim(regexp_replace(incident_address_1, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS incident_address_1,
        nullif(trim(regexp_replace(incident_address_2, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS incident_address_2,
        nullif(trim(regexp_replace(incident_intersection_1, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS incident_intersection_1,
        nullif(trim(regexp_replace(incident_intersection_2, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS incident_intersection_2,
        nullif(trim(regexp_replace(incident_zip_code, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS zip_text,
        nullif(trim(regexp_replace(customer_zip_code, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS customer_zip_text,
        nullif(trim(regexp_replace(council_district, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS council_text,
        nullif(trim(regexp_replace(police_district, '[ \t\n\r\x0B\f\x{00A0}]+', ' ', 'g')), '') AS police_text
    FROM firsts
    WHERE copy_no = 1
),
parsed AS (
    SELECT t.*,
        coalesce(ra.target_value, t.agency, 'Unassigned') AS agency_clean,
        coalesce(rs.target_value, t.case_status) AS status_clean,
        CASE
            WHEN regexp_full_match(created_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]')
                THEN try_strptime(created_text, '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(replace(created_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS created_at,
        CASE
            WHEN regexp_full_match(closed_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]')
                THEN try_strptime(closed_text, '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(closed_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(replace(closed_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS closed_at,
        CASE WHEN isfinite(try_cast(lat_text AS DOUBLE)) THEN try_cast(lat_text AS DOUBLE) END AS lat0,
        CASE WHEN isfinite(try_cast(lon_text AS DOUBLE)) THEN try_cast(lon_text AS DOUBLE) END AS lon0,
        try_cast(council_text AS DOUBLE) AS council0,
        try_cast(police_text AS DOUBLE) AS police0
    FROM txt t
    LEFT JOIN (SELECT DISTINCT source_value, target_value FROM label_renames WHERE field = 'agency') ra
        ON ra.source_value = t.agency
    LEFT JOIN (SELECT DISTINCT source_value, target_value FROM label_renames WHERE field = 'case_status') rs
        ON rs.source_value = t.case_status
),
placed AS (
    SELECT p.*,
        coalesce(p.case_summary, '(blank)') AS request_type,
        CASE
            WHEN lat0 IS NULL OR lon0 IS NULL OR lat0 = 0 OR lon0 = 0 THEN 'missing'
            WHEN lon0 = lat0 THEN 'copy'
            WHEN lat0 NOT BETWEEN 39.60::DOUBLE AND 39.92::DOUBLE
                OR lon0 NOT BETWEEN -105.12::DOUBLE AND -104.59::DOUBLE THEN 'outside'
            ELSE 'ok'
        END AS coordinate_reason,
        epoch(closed_at - created_at) / 3600.0 AS raw_hours
    FROM parsed p
),
rule_categories AS (
    SELECT t.request_type, arg_min(r.category, r.priority) AS rule_category
    FROM (SELECT DISTINCT request_type FROM placed) t
    JOIN category_rules r ON regexp_matches(lower(t.request_type), r.pattern)
    GROUP BY t.request_type
),
annotated AS (
    SELECT p.*,
        CASE WHEN coordinate_reason = 'ok' THEN lat0 END AS latitude,
        CASE WHEN coordinate_reason = 'ok' THEN lon0 END AS longitude,
        coalesce(sl.status_group, 'open') AS status_group,
        coalesce(rc.rule_category, af.category, 'Other') AS request_category
    FROM placed p
    LEFT JOIN status_labels sl ON sl.case_status = p.status_clean
    LEFT JOIN rule_categories rc ON rc.request_type = p.request_type
    LEFT JOIN agency_fallback af ON af.agency = p.agency_clean
)
SELECT
    printf('%d-%06d', file_year, row_pos) AS request_id,
    CAST(file_year AS SMALLINT) AS file_year,
    created_at,
    closed_at,
    CAST(created_at AS DATE) AS created_date,
    CAST(year(created_at) AS SMALLINT) AS created_year,
    CAST(date_trunc('month', created_at) AS TIMESTAMP) AS created_month,
    CAST(hour(created_at) AS SMALLINT) AS created_hour,
    CAST(isodow(created_at) - 1 AS SMALLINT) AS created_dow,
    CASE WHEN raw_hours >= 0 THEN raw_hours END AS hours_to_close,
    CASE WHEN raw_hours >= 0 THEN raw_hours END / 24.0 AS days_to_close,
    closed_at IS NOT NULL AS is_closed,
    coalesce(raw_hours < 0, false) AS flag_closed_before_created,
    request_type,
    request_category,
    status_group,
    CASE
        WHEN coalesce(case_source, '') = 'PocketGov' THEN 'App (PocketGov)'
        WHEN coalesce(case_source, '') = 'Phone' THEN 'Phone'
        WHEN coalesce(case_source, '') IN ('Chat', 'Citibot', 'Request Form')
            OR contains(coalesce(case_source, ''), 'Online')
            OR contains(coalesce(case_source, ''), 'Web') THEN 'Web & Chat'
        WHEN starts_with(coalesce(case_source, ''), 'City Council') THEN 'Council Office'
        WHEN starts_with(coalesce(case_source, ''), 'Email') THEN 'Email'
        ELSE 'Other'
    END AS channel,
    CASE fcr_text WHEN 'Y' THEN true WHEN 'N' THEN false END AS first_call_resolution,
    (latitude IS NOT NULL AND longitude IS NOT NULL) OR incident_address_1 IS NOT NULL
        OR incident_intersection_1 IS NOT NULL AS has_location,
    ((latitude IS NOT NULL AND longitude IS NOT NULL) OR incident_address_1 IS NOT NULL
        OR incident_intersection_1 IS NOT NULL)
        AND status_group IN ('answered', 'resolved', 'open') AS is_field_request,
    incident_address_1,
    incident_address_2,
    incident_intersection_1,
    incident_intersection_2,
    CASE WHEN regexp_matches(zip_text, '^[0-9]{5}') AND substr(zip_text, 1, 5) <> '00000'
        THEN substr(zip_text, 1, 5) END AS incident_zip,
    CASE WHEN regexp_matches(customer_zip_text, '^[0-9]{5}') AND substr(customer_zip_text, 1, 5) <> '00000'
        THEN substr(customer_zip_text, 1, 5) END AS customer_zip,
    latitude,
    longitude,
    CASE WHEN council0 BETWEEN 1 AND 11 AND council0 = floor(council0)
        THEN CAST(council0 AS SMALLINT) END AS council_district,
    CASE WHEN police0 BETWEEN 1 AND 7 AND police0 = floor(police0)
        THEN CAST(police0 AS SMALLINT) END AS police_district,
    case_summary,
    agency_clean AS agency,
    status_clean AS case_status,
    case_source
FROM annotated
WHERE created_at IS NOT NULL
