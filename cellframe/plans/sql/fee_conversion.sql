SELECT enrolment_id, unnest(['USD', 'JPY', 'AUD']) AS currency, fee_clp,
       fee_clp / unnest([980.39, 6.48, 636.63]::DOUBLE[]) AS amount
FROM forms
WHERE isfinite(fee_clp) AND fee_clp >= 0
