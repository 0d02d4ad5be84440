"""Warehouse load jobs. They share state only through warehouse tables and are safe to rerun."""
