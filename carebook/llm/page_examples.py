"""Labelled example pages for the main-text model.

Invented pages in common layouts.  Everything under an element marked
``data-main`` is main text, everything under ``data-other`` is not, and the
innermost mark counts.  LONG, MID and SHORT stand for sentences of such length.
"""

TEXTS = {
    "LONG": "The survey went on for three summers, and each year the group walked the same path along the river, counted the nests and wrote down what had changed since the last visit.",
    "MID": "The bridge was closed for repairs until late autumn.",
    "SHORT": "A short note.",
}

EXAMPLES = [
    """<body><header class="site-header top"><div class="logo">SHORT</div><nav class="menu main-nav"><ul><li><a href="#">Home</a></li><li><a href="#">News</a></li></ul></nav></header>
    <main class="content"><article data-main class="post"><h1>MID</h1><p>LONG</p><p>LONG</p><h2>SHORT</h2><p>SHORT</p><ul><li>MID</li><li>SHORT</li></ul><blockquote><p>MID</p></blockquote>
    <div data-other class="share social"><a href="#">Share</a> <a href="#">Tweet</a></div></article></main>
    <aside class="sidebar widget"><h3>Popular</h3><ul><li><a href="#">MID</a></li><li><a href="#">MID</a></li></ul></aside><footer class="footer"><p>Copyright SHORT</p><a href="#">Terms</a></footer></body>""",
    """<body><div id="header"><a href="#">Home</a></div><div id="menu"><a href="#">One</a><a href="#">Two</a></div><div id="content" data-main><h1>MID</h1><div class="text"><p>LONG</p><p>SHORT</p><p>LONG</p></div>
    <table><tr><th>SHORT</th><td>SHORT</td></tr><tr><td>MID</td><td>SHORT</td></tr></table></div><div id="sidebar"><p>MID</p><p>LONG</p></div>
    <div id="comments"><h3>Comments</h3><div class="comment"><p>LONG</p></div><div class="comment reply"><p>MID</p></div></div><div id="footer"><p>MID</p></div></body>""",
    """<body><div class="cookie notice banner"><p>LONG</p><button>OK</button></div><div class="wrapper container"><div class="breadcrumb"><a href="#">A</a> <a href="#">B</a></div>
    <div class="article story entry" data-main><h1>MID</h1><p>MID</p><p>LONG</p><figure><figcaption>MID</figcaption></figure><pre>MID</pre><div data-other class="ad advert"><p>MID</p></div><p>LONG</p></div>
    <div class="related recommended"><h4>More</h4><p><a href="#">MID</a></p><p><a href="#">MID</a></p></div><form class="newsletter subscribe"><label>SHORT</label><p>MID</p><input><button>Go</button></form></div></body>""",
    """<body><nav><ul><li><a href="#">word</a></li><li><a href="#">word</a></li><li><a href="#">word</a></li></ul></nav><div class="ad">MID</div><article data-main><h1>MID</h1><p>LONG</p><p>SHORT</p><p>MID</p></article><footer>MID</footer></body>""",
    """<body><nav><a href="#">word</a></nav><div class="ads sponsored promo">LONG</div><main data-main><h1>MID</h1><section><h2>SHORT</h2><p>LONG</p><p>LONG</p></section><section><h2>SHORT</h2><p>MID</p><ol><li>MID</li></ol></section></main>
    <section class="comments"><h2>SHORT</h2><article class="comment"><header>SHORT</header><p>LONG</p></article><article class="comment"><p>MID</p></article></section><footer><nav><a href="#">a</a></nav><p>LONG</p></footer></body>""",
    """<body><div class="page"><div class="navbar toolbar"><a href="#">x</a></div><div class="post body" data-main><p>LONG</p><p>LONG</p><dl><dt>SHORT</dt><dd>MID</dd></dl><aside data-other class="sidebar"><p>MID</p></aside><p>SHORT</p>
    <footer data-other><p>MID</p></footer></div><div class="popup modal"><p>MID</p></div><div class="disqus discussion"><p>LONG</p></div></div></body>""",
    """<body><header><h1>SHORT</h1><p>MID</p></header><div data-main><h2>MID</h2><p>LONG</p><p>LONG</p><p>LONG</p><p>SHORT</p></div><aside><p>LONG</p></aside><aside class="notice"><p>MID</p></aside><form><p>MID</p><select><option>a</option></select></form><footer><p>MID</p></footer></body>""",
    """<body><div class="topbar login search"><form><input></form><p>SHORT</p></div><div class="main"><div class="main-content" data-main><header><h1>MID</h1></header><p>LONG</p><p>MID</p><div><p>LONG</p><p>SHORT</p></div></div>
    <div class="side right"><div class="box"><p>MID</p><a href="#">MID</a></div></div></div><div class="bottom copyright legal disclaimer"><p>MID</p></div><div class="pagination pager"><a href="#">1</a><a href="#">2</a></div></body>""",
    """<body><nav><ul><li><a href="#">word</a></li><li><a href="#">word</a></li></ul></nav><div class="ad">MID</div><article data-main><h1>SHORT</h1><p>SHORT</p></article><footer>SHORT</footer></body>""",
    """<body><nav><ul><li><a href="#">word</a></li></ul></nav><div class="ad">LONG</div><article data-main><h1>SHORT</h1><p>SHORT</p><p>MID</p></article><footer>MID</footer></body>""",
    """<body><article data-main><h1>MID</h1><p>LONG</p><div data-other class="ad">SHORT</div><p>LONG</p><div data-other class="related"><a href="#">MID</a></div><div data-other class="notice">MID</div><p>MID</p>
    <nav data-other><a href="#">x</a></nav><form data-other><p>SHORT</p></form><div data-other class="newsletter promo">MID</div><div data-other class="comments"><p>MID</p></div></article></body>""",
    """<body><p data-main>MID</p><p data-main>LONG</p><p data-main>SHORT</p><div class="footer">SHORT</div></body>""",
    """<body><p data-main>LONG</p><p data-main>LONG</p><p data-main>SHORT</p></body>""",
    """<body><div role="navigation"><a href="#">x</a></div><div role="main" data-main><h1>SHORT</h1>LONG<div>LONG</div></div><div role="complementary"><p>LONG</p></div><div role="contentinfo"><p>MID</p></div><div role="banner"><p>MID</p></div>
    <div class="alert warning message"><p>MID</p></div><div class="reactions responses user-comments"><p>LONG</p></div></body>""",
]
