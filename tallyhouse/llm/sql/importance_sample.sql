WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents
    UNION ALL
    SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), buckets AS (
    -- CRC-32 bit by bit, each byte's lowest bit first. 3988292384 is its polynomial, EDB88320.
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(encode(word)::BIT, xor(n, 7)::INT) FOR n IN range(8 * strlen(word))],
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384))) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) - t AS s
    FROM words JOIN buckets USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_words, sum(gain)::BIGINT AS total
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, coalesce(n_words, 0) AS n_features, coalesce(total, 0) AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score,
           n_features >= 20 AS is_eligible
    FROM documents LEFT JOIN weights USING (doc_id)
), placed AS (
    SELECT *, row_number() OVER (ORDER BY is_eligible DESC, score DESC, doc_id) AS place,
           10 * count(*) FILTER (is_eligible) OVER () // 100 AS drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, if(place <= drawn, place, NULL) AS rank FROM placed
