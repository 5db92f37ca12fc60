SELECT *, (sum(inventory) OVER (PARTITION BY location, year_month_key))::DECIMAL(28,4)
              AS total_inventory,
       inventory::DOUBLE / total_inventory::DOUBLE AS perc
FROM (SELECT master_location AS location, month_of(counted_on) AS year_month_key, operation_mode,
             sum(inventory)::DECIMAL(28,4) AS inventory
      FROM herd_inventory
      WHERE master_location IS NOT NULL AND counted_on IS NOT NULL AND operation_mode IS NOT NULL
        AND inventory >= 0
      GROUP BY ALL)
QUALIFY total_inventory > 0
