"""Reading the warehouse tables and flat files, and writing results."""
