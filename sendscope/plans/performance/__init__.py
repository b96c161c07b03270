"""Performance reports for campaigns, templates, links and send times."""
