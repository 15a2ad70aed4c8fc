WITH turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text) - 1 AS place,
        place // 512 AS part,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '<\\\1', 'g') AS content
    FROM (
        SELECT conv_id, turn, role, coalesce(text, '') AS text FROM conversations
        QUALIFY turn IS NULL
            OR row_number() OVER (PARTITION BY conv_id, turn, role, coalesce(text, '')) = 1
    )
), messages AS (
    SELECT turns.*, perspective, '<|im_start|>' || CASE
            WHEN role = perspective THEN 'assistant'
            WHEN role = 'system' THEN 'system'
            WHEN regexp_matches(role, '[\s<>|%+]')
                THEN 'user name=' || replace(url_encode(role), '%20', '+')
            ELSE 'user name=' || coalesce(role, 'unknown')
        END || chr(10) || content || '<|im_end|>' AS message
    FROM turns
    JOIN (SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role != 'system') sides
        ON turns.conv_id IS NOT DISTINCT FROM sides.conv_id
), measured AS (
    SELECT *, sum(length(message) + 1) OVER (
        PARTITION BY conv_id, part, perspective ORDER BY place) - 1 AS stop
    FROM messages
)
SELECT conv_id, part, perspective, count(*) AS n_turns,
    string_agg(message, chr(10) ORDER BY place) AS text,
    string_agg((stop - length(content || '<|im_end|>')) || ':' || stop, ',' ORDER BY place)
        FILTER (role = perspective) AS loss_spans
FROM measured
GROUP BY conv_id, part, perspective
