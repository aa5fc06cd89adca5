SELECT * FROM overall_kpis
