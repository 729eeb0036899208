SELECT row_number() OVER (
           ORDER BY service_type, total_amount DESC NULLS LAST, pickup_datetime NULLS LAST, vendorid NULLS LAST,
                    pulocationid NULLS LAST
       ) AS row_no,
       service_type, total_amount, pickup_datetime, vendorid, pulocationid
FROM (${reports/metered_trips})
