"""Readers for the log, its archive and the other tables; work folders."""
