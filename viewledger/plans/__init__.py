"""The daily job and its stages: staging, video merge, subscriber log and channel ranking."""
