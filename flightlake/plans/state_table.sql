-- Keyed state table, written independently of the Spark plan (DuckDB dialect).
-- Each CTE is one step: documents, vectors, slot texts, typed slots,
-- reject reasons, box, and the latest row per key.
WITH state_docs AS (
  SELECT file_name AS source_file, landed_at, doc, json_valid(doc) AS parsed
  FROM snapshot_docs WHERE starts_with(file_name, 'states/')
), state_lists AS (
  SELECT source_file, parsed,
         CAST(trunc(TRY_CAST(json_extract_string(doc, '$.time') AS DECIMAL(38,10))) AS BIGINT) AS snapshot_time,
         CASE WHEN json_type(doc, '$.states') = 'ARRAY' THEN from_json(json_extract(doc, '$.states'), '["json"]') END AS vl
  FROM state_docs WHERE parsed
), state_vectors AS (
  SELECT source_file, snapshot_time, CAST(generate_subscripts(vl, 1) - 1 AS INTEGER) AS pos, unnest(vl) AS v
  FROM state_lists
), slot_texts AS (
  SELECT source_file, snapshot_time, pos,
    json_extract_string(v, '$[0]') AS t0, json_extract_string(v, '$[1]') AS t1, json_extract_string(v, '$[2]') AS t2,
    json_extract_string(v, '$[3]') AS t3, json_extract_string(v, '$[4]') AS t4, json_extract_string(v, '$[5]') AS t5,
    json_extract_string(v, '$[6]') AS t6, json_extract_string(v, '$[7]') AS t7, json_extract_string(v, '$[8]') AS t8,
    json_extract_string(v, '$[9]') AS t9, json_extract_string(v, '$[10]') AS t10, json_extract_string(v, '$[11]') AS t11,
    json_extract_string(v, '$[12]') AS t12, json_extract_string(v, '$[13]') AS t13, json_extract_string(v, '$[14]') AS t14,
    json_extract_string(v, '$[15]') AS t15, json_extract_string(v, '$[16]') AS t16, json_extract_string(v, '$[17]') AS t17,
    json_type(v, '$[12]') AS j12, json_type(v, '$[13]') AS j13, json_type(v, '$[17]') AS j17
  FROM state_vectors
), typed_vectors AS (
  SELECT source_file, snapshot_time, pos,
    t0 AS icao24, t1 AS callsign, t2 AS origin_country,
    CAST(trunc(TRY_CAST(t3 AS DECIMAL(38,10))) AS BIGINT) AS time_position,
    CAST(trunc(TRY_CAST(t4 AS DECIMAL(38,10))) AS BIGINT) AS last_contact,
    TRY_CAST(t5 AS DECIMAL(18,6)) AS longitude, TRY_CAST(t6 AS DECIMAL(18,6)) AS latitude,
    TRY_CAST(t7 AS DECIMAL(18,6)) AS baro_altitude, TRY_CAST(t8 AS BOOLEAN) AS on_ground,
    TRY_CAST(t9 AS DECIMAL(18,6)) AS velocity, TRY_CAST(t10 AS DECIMAL(18,6)) AS true_track,
    TRY_CAST(t11 AS DECIMAL(18,6)) AS vertical_rate, t12 AS sensors,
    TRY_CAST(t13 AS DECIMAL(18,6)) AS geo_altitude, t14 AS squawk, TRY_CAST(t15 AS BOOLEAN) AS spi,
    CAST(trunc(TRY_CAST(t16 AS DECIMAL(38,10))) AS INTEGER) AS position_source,
    CAST(trunc(TRY_CAST(t17 AS DECIMAL(38,10))) AS INTEGER) AS category,
    t0, t3, t4, t5, t6, t7, t9, t10, t11, t13, t16, t17, j12, j13, j17
  FROM slot_texts
), judged_vectors AS (
  SELECT *, CASE
    WHEN t0 IS NULL OR t3 IS NULL THEN 'null_key'
    WHEN t0 = '' THEN 'empty_key'
    WHEN time_position IS NULL THEN 'bad_cast:time_position'
    WHEN t4 IS NOT NULL AND last_contact IS NULL THEN 'bad_cast:last_contact'
    WHEN t5 IS NOT NULL AND longitude IS NULL THEN 'bad_cast:longitude'
    WHEN t6 IS NOT NULL AND latitude IS NULL THEN 'bad_cast:latitude'
    WHEN t7 IS NOT NULL AND baro_altitude IS NULL THEN 'bad_cast:baro_altitude'
    WHEN t9 IS NOT NULL AND velocity IS NULL THEN 'bad_cast:velocity'
    WHEN t10 IS NOT NULL AND true_track IS NULL THEN 'bad_cast:true_track'
    WHEN t11 IS NOT NULL AND vertical_rate IS NULL THEN 'bad_cast:vertical_rate'
    WHEN t13 IS NOT NULL AND geo_altitude IS NULL THEN 'bad_cast:geo_altitude'
    WHEN t16 IS NOT NULL AND position_source IS NULL THEN 'bad_cast:position_source'
    WHEN t17 IS NOT NULL AND category IS NULL THEN 'bad_cast:category'
  END AS reason
  FROM typed_vectors
), valid_states AS (
  SELECT icao24, time_position, callsign, origin_country, last_contact, longitude, latitude,
         baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude,
         squawk, spi, position_source, category, snapshot_time, source_file, pos
  FROM judged_vectors
  WHERE reason IS NULL AND latitude BETWEEN 49.00 AND 54.83 AND longitude BETWEEN 14.12 AND 24.15
), valid_unboxed AS (
  SELECT icao24, time_position, callsign, origin_country, last_contact, longitude, latitude,
         baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude,
         squawk, spi, position_source, category, snapshot_time, source_file, pos
  FROM judged_vectors WHERE reason IS NULL
), state_table_unboxed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, time_position
      ORDER BY snapshot_time DESC NULLS LAST, source_file DESC, pos DESC) AS rn
    FROM valid_unboxed) WHERE rn = 1
), state_table AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, time_position
      ORDER BY snapshot_time DESC NULLS LAST, source_file DESC, pos DESC) AS rn
    FROM valid_states) WHERE rn = 1
)
