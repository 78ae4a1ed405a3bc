"""Pure DataFrame operators: tables in, tables out, no actions."""
