WITH amounts AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(total_amount) AS amount,
        count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges
    FROM trip_records
    GROUP BY ALL
)
SELECT *, (amount * least(reversals, charges))::DECIMAL(22, 2) AS cancelled_amount FROM amounts WHERE reversals > 0
