-- Balanced class weights n / (classes x class count) of the labelled applications.
WITH c AS (SELECT TARGET, count(*) AS n FROM application_train GROUP BY TARGET)
SELECT TARGET, CAST(n AS BIGINT) AS count,
       (SELECT sum(n) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n) AS weight
FROM c
