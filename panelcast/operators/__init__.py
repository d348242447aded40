"""DataFrame-in, DataFrame-out operators over keyed monthly series."""
