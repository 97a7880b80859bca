"""Command-line interface with one subcommand per job, for scheduled or manual runs."""
