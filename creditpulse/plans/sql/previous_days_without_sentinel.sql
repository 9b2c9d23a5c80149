-- Previous applications with the 365243 'no date' sentinel nulled in the five day columns.
SELECT SK_ID_PREV,
       CASE WHEN DAYS_FIRST_DRAWING = 365243 THEN NULL ELSE DAYS_FIRST_DRAWING END::DOUBLE AS DAYS_FIRST_DRAWING,
       CASE WHEN DAYS_FIRST_DUE = 365243 THEN NULL ELSE DAYS_FIRST_DUE END::DOUBLE AS DAYS_FIRST_DUE,
       CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END::DOUBLE
         AS DAYS_LAST_DUE_1ST_VERSION,
       CASE WHEN DAYS_LAST_DUE = 365243 THEN NULL ELSE DAYS_LAST_DUE END::DOUBLE AS DAYS_LAST_DUE,
       CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END::DOUBLE AS DAYS_TERMINATION
FROM previous_application
