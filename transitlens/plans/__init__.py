"""Job plans: settings, the lazily built warehouse and the runnable jobs."""
