-- Distinct responses, with the body as JSON if it is one object.
SELECT DISTINCT *, CASE WHEN json_type(try_cast(body AS json)) = 'OBJECT' THEN body::json END AS document
FROM quote_responses
