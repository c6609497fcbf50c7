"""Jobs that load data from the landing zone through the warehouse tables."""
