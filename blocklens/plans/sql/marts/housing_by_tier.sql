SELECT income_tier, acs_year, cbg_count,
       avg_rent_burden_pct, total_rent_burdened_hh, total_severely_burdened_hh
FROM national_summary
