"""The three batch stages (collect, sentiment, forecast), which pass data downstream through files."""
