"""Read-only reports for advertisers and analysts."""
