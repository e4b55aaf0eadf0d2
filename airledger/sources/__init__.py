"""Readers and writers for job input files, and the feed page downloader."""
