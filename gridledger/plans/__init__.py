"""Lazy query plans for reports. Generation is net unless a name says otherwise."""
