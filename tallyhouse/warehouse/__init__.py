"""The sales warehouse: order extracts, staging, slowly changing dimensions, facts and reports."""
