"""Statistical models fitted to daily site metrics."""
