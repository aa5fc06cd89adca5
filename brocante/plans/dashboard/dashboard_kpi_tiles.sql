SELECT
    kpi,
    CASE WHEN isfinite(figure) THEN figure ELSE 0 END AS value,
    replace(CASE kpi WHEN 'revenue' THEN format('{:,.2f} €', value) ELSE format('{:,}', value::BIGINT) END, ',', ' ')
        AS display
FROM (SELECT COLUMNS(*)::DOUBLE FROM overall_kpis)
UNPIVOT INCLUDE NULLS (figure FOR kpi IN (COLUMNS(*)))
