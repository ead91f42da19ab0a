-- The files that hold one JSON object or one list of only objects, with those as a list.
WITH parsed AS (
    SELECT file_name, if(json_valid(body), body, 'null')::JSON AS content FROM match_files
),
listed AS (
    SELECT file_name, if(json_type(content) = 'ARRAY', content -> '$[*]', [content]) AS documents
    FROM parsed
)
SELECT file_name, replace(file_name, '.json', '') AS id, documents
FROM listed
WHERE len([1 FOR document IN documents IF json_type(document) <> 'OBJECT']) = 0
