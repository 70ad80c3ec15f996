-- The value of each spelling of a flag.
MAP {'1': true, '1.0': true, 'true': true, '0': false, '0.0': false, 'false': false}
