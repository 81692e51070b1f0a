"""DataFrame operators: reading rules, summaries, serving views and reports."""
