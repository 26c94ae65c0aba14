"""DataFrame-to-DataFrame steps of the request handler and its reports."""
