-- Per payment row: paid share (IEEE x/0, 0/0 null), shortfall, days past due and days before due.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       CASE WHEN AMT_PAYMENT IS NULL OR AMT_INSTALMENT IS NULL THEN NULL
            WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
            WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE
            WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END AS PAYMENT_PERC,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS DPD,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS DBD
FROM installments_payments
