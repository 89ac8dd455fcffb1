"""Readers that turn raw tables and files into labelled frames."""
