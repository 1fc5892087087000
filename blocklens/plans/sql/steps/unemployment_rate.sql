SELECT *, round(10000 * unemployed / nullif(labor_force, 0)) / 100 AS unemployment_rate_pct
FROM rename_cells
