-- Stored rows, distinct responses and distinct hashed respondents per form.
SELECT form_id,
       count(*) AS stored_rows,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT CASE WHEN respondent_email NOT IN ('', 'None') THEN sha256(respondent_email) END) AS respondents
FROM raw_layer
GROUP BY form_id
