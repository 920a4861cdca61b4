-- WGS-84 metres from (lat1, lon1) to (lat2, lon2) by Vincenty's inverse formula; 0 below 1 mm.
-- It does not converge for nearly opposite positions.
list_transform([list_reduce(
    list_transform(range(13), lambda i: {
        'u1': atan((1 - 1 / 298.257223563e0) * tan(radians(lat1))),
        'u2': atan((1 - 1 / 298.257223563e0) * tan(radians(lat2))),
        'east': radians(lon2 - lon1), 'turn': radians(lon2 - lon1), 'metres': 0e0}),
    lambda s, unused: list_transform([{
        'sin_arc': sqrt(pow(cos(s.u2) * sin(s.turn), 2)
            + pow(cos(s.u1) * sin(s.u2) - sin(s.u1) * cos(s.u2) * cos(s.turn), 2)),
        'cos_arc': sin(s.u1) * sin(s.u2) + cos(s.u1) * cos(s.u2) * cos(s.turn)}],
    lambda g: list_transform([{
        'arc': atan2(g.sin_arc, g.cos_arc),
        'sin_az': coalesce(cos(s.u1) * cos(s.u2) * sin(s.turn) / nullif(g.sin_arc, 0), 0)}],
    lambda h: list_transform([{
        'mid': coalesce(g.cos_arc - 2 * sin(s.u1) * sin(s.u2) / nullif(1 - h.sin_az ^ 2, 0), 0),
        'c': (1 - h.sin_az ^ 2) * (4 + (1 + 3 * h.sin_az ^ 2) / 298.257223563e0)
            / 16 / 298.257223563e0,
        'uu': (1 - h.sin_az ^ 2) * 0.006739496742276434e0}],
    lambda k: list_transform([{
        'a': 1 + k.uu / 16384 * (4096 + k.uu * (-768 + k.uu * (320 - 175 * k.uu))),
        'b': k.uu / 1024 * (256 + k.uu * (-128 + k.uu * (74 - 47 * k.uu)))}],
    lambda z: {
        'u1': s.u1, 'u2': s.u2, 'east': s.east,
        'turn': s.east + (1 - k.c) / 298.257223563e0 * h.sin_az
            * (h.arc + k.c * g.sin_arc * (k.mid + k.c * g.cos_arc * (2 * k.mid ^ 2 - 1))),
        'metres': 6356752.314245179e0 * z.a * (h.arc - z.b * g.sin_arc * (k.mid + z.b / 4 * (
            g.cos_arc * (2 * k.mid ^ 2 - 1)
            - z.b / 6 * k.mid * (4 * g.sin_arc ^ 2 - 3) * (4 * k.mid ^ 2 - 3))))
    })[1])[1])[1])[1]).metres], lambda metres: if(metres < 0.001, 0, metres))[1]
