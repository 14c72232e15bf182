-- The catalogue answers that succeeded and hold a JSON object.
SELECT *, try_cast(body AS JSON) AS document
FROM catalogue_answers
WHERE http_status = 200 AND json_type(document) = 'OBJECT'
