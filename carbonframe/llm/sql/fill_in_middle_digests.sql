WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           list_transform([1, 9, 17, 25],
               lambda start: ('0x' || substr(sha256(concat('1:', doc_id)), start, 8))::bigint) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), pieces AS (
    SELECT *, '<P>' || substr(body, 1, low) AS head, '<M>' || substr(body, low + 1, high - low) AS gap,
           '<S>' || substr(body, high + 1) AS tail
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || gap WHEN 'spm' THEN tail || head || gap
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM pieces
