"""Parsing, validation and audits for the video API's channel, listing and statistics feeds."""
